"""Synthetic HTML pages that each cover one extraction edge case, mapped to their expected main text."""

FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower meadows, the ford and most of the lane."
SECOND_PARAGRAPH = "Farmers moved their herds uphill in good time, and nobody was hurt."
COMMENT_TEXT = "I have lived here for forty years and have never seen anything like it, what a night that was for all of us."
NAV_LINKS = "<a href=/>Home</a> <a href=/news>News</a> <a href=/about>About us</a>"
HEADLINE = "<h1>High water</h1>"
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = (
    f"{HEADLINE}<p>{FIRST_PARAGRAPH}</p><h2>On the farms</h2><p>{SECOND_PARAGRAPH}</p>"
)
COMMENTS_HTML = "".join(
    f"<div><div>{name}</div><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>"
    for name in ("Ann", "Bo", "Cy", "Di")
)


def _text(heading: str = "") -> str:
    return " ".join(
        filter(None, ["High water", FIRST_PARAGRAPH, heading, SECOND_PARAGRAPH])
    )


LAYOUTS = dict.fromkeys(
    [
        f"""<header><h1>Valley Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
        <aside><p>{COMMENT_TEXT}</p></aside><footer>Filed under weather</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></main>""",
        f"""<body class=has-sidebar><div id=cookieBanner><p>We use cookies to improve this site.</p></div>
        <div class=top-menu>{NAV_LINKS}</div><div class="post-body">{ARTICLE}<div class=ad-slot>Buy boots now.</div></div>
        <ul class=comment-list><li><p>{COMMENT_TEXT}</p></li></ul><div id=footer>All rights reserved.</div>""",
        f"<div class=x1>{NAV_LINKS}</div><div class=x2>{ARTICLE}</div><div class=x3>&copy; Valley Post</div>",
        f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}</table><form><p>Sign up for our letter.</p><input></form>",
        f"""<article>{ARTICLE}<div hidden>{COMMENT_TEXT}</div><div class=share>{NAV_LINKS}</div>
        <div class=comments>{COMMENT_TEXT}</div>""",
        f"""<form id=page><div id=nav>{NAV_LINKS}</div><div id=content>{ARTICLE}</div>
        <div class=sidebar>{COMMENT_TEXT}</div></form>""",
        f"<div><p>{COMMENT_TEXT}</p></div><article>{ARTICLE}<div>{NAV_LINKS}</div></article><div><p>{COMMENT_TEXT}</p></div>",
        f"<main><article>{ARTICLE}</article><section><h2>Comments</h2><div><p>{COMMENT_TEXT}</p></div></section></main>",
        f"<main>{ARTICLE}</main><aside><article><h2><a href=/>Also today</a></h2><p>{COMMENT_TEXT}</p></article></aside>",
        f"<div class=layout-sidebar><div>{NAV_LINKS}</div><div>{ARTICLE}</div></div>",
        f"<article>{ARTICLE.replace('</h1>', '</h1><div class=content>')}</div></article>",
        f"{NAV_LINKS}{ARTICLE}<p>&copy; 2024 Valley Post. All rights reserved.</p>",
        f"<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>{ARTICLE}<hr>Copyright &copy; Valley Post<p>{NAV_LINKS}",
    ],
    _text("On the farms"),
)

MISLEADING_NAME_PAGES = {
    f"<article>{HEADLINE}{PARAGRAPHS.replace('<p>', '<p class=paywall>')}</article>": _text(),
    f"<article>{HEADLINE}<p>{FIRST_PARAGRAPH}</p><p class=paywall>{SECOND_PARAGRAPH}</p></article>": _text(),
    f'<nav>{NAV_LINKS}</nav><article>{HEADLINE}<div class="article-body paywall">{PARAGRAPHS}</div></article>': _text(),
    f'{HEADLINE}<div class="article-body paywall">{PARAGRAPHS}</div>': _text(),
    f'<div>We use cookies on this site.</div><article class="post comments-open">{HEADLINE}{PARAGRAPHS}': _text(),
    f'<article class="post comments-open">{HEADLINE}{PARAGRAPHS}</article><p>This site stores cookies.</p>': _text(),
    f"<article>{HEADLINE}<p>{FIRST_PARAGRAPH}</p><section id=side-effects><p>{SECOND_PARAGRAPH}</p></section></article>": _text(),
    **{
        f"<article>{HEADLINE}<p>{FIRST_PARAGRAPH}</p>{section.format(heading)}</article><footer>{NAV_LINKS}</footer>": _text(
            heading
        )
        for heading, section in [
            (
                "Side effects",
                f"<section id=side-effects><h2>{{}}</h2><p>{SECOND_PARAGRAPH}</p></section>",
            ),
            (
                "Related work",
                f"<section id=related-work><h2>{{}}</h2><p>{SECOND_PARAGRAPH}</p></section>",
            ),
            (
                "What others found",
                f"<section id=related-work><h2>{{}}</h2><p>{SECOND_PARAGRAPH}</p></section>",
            ),
            (
                "Legal history",
                f"<h2 id=legal-history>{{}}</h2><p>{SECOND_PARAGRAPH}</p>",
            ),
            (
                "Form and function",
                f"<h2 id=form-and-function>{{}}</h2><p>{SECOND_PARAGRAPH}</p>",
            ),
        ]
    },
}

BOILERPLATE_PAGES = dict.fromkeys(
    [
        *(
            template.format(HEADLINE + PARAGRAPHS, comments)
            for template in (
                "<article>{}{}</article>",
                "<div>{}</div>{}",
                "<div id=content>{}{}</div>",
            )
            for comments in (
                f"<ol class=commentlist><li><p>{COMMENT_TEXT}</p><li><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></ol>",
                f"<div id=disqus_thread><p>{COMMENT_TEXT}</p></div>",
                f"<h3>12 Comments</h3>{COMMENTS_HTML}",
                f"<div><div>12 Comments</div>{COMMENTS_HTML}</div>",
                f"<h2>Comments</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT} {COMMENT_TEXT}</p>",
            )
        ),
        f'<article>{HEADLINE}<span class="cookie-notice">Please accept our biscuits.</span>{PARAGRAPHS}</article>',
        f'<article>{HEADLINE}<p>{FIRST_PARAGRAPH} <span class="cookie-notice">We use cookies.</span> {SECOND_PARAGRAPH}</p></article>',
        f"<article>{HEADLINE}<p>{FIRST_PARAGRAPH}<span class=ad><a class=x href=/>Buy boots</a></span>{SECOND_PARAGRAPH}</p></article>",
        f"<article>{HEADLINE}{PARAGRAPHS.replace('river', 'r<x-y>iv</x-y>er')}</article>",
    ],
    _text(),
)
