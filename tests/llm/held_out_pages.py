"""Synthetic layouts modelled on real sites. This is a held-out set: do not use it to develop the extractor.

In a layout, ``$M12`` is a placeholder for a twelve-word sentence of main text and ``$m3`` for three words without a full
stop. ``$X12`` and ``$x3`` are the equivalents for boilerplate.
"""

import random
import re

WORDS = (
    "the of and to in a was that for with on as council harbour winter engine garden letter signal market river stone "
    "school window bridge morning people history number village kitchen railway measured opened carried finished "
    "decided followed quiet narrow early several bright common later almost together never"
).split()

LAYOUTS = [
    """<div id=page class=site><header id=masthead><p class=site-title><a href=/>$x2</a><p class=site-description>$x6
    <nav id=site-navigation>$L</nav></header><div id=primary><main id=main><article id=post-7 class="post-7 hentry">
    <header class=entry-header><h1 class=entry-title>$m6</h1></header><div class=entry-content><p>$M40<p>$M55
    <h2 class=wp-block-heading>$m3</h2><ul><li>$m5<li>$m8</ul><p>$M30</p><div class=sharedaddy><h3>Share this:</h3>$L
    </div></div><footer class=entry-footer>$x4</footer></article><div id=comments><h2>2 thoughts on $x4</h2>
    <ol class=comment-list><li><article><footer>$x4</footer><div class=comment-content><p>$X70</div></article><li>
    <article><footer>$x4</footer><div class=comment-content><p>$X90</div></article></ol></div></main></div>
    <aside id=secondary><section class=widget><h2>$x1</h2><p>$X35</section></aside><footer id=colophon>$x5</footer>""",
    """<div id=mw-head>$L</div><div id=content class=mw-body><h1 id=firstHeading>$m2</h1><div id=bodyContent>
    <div class=mw-parser-output><p>$M60<p>$M35</p><div id=toc class=toc><h2>Contents</h2>$L</div>
    <h2><span class=mw-headline id=Popular_culture>$m2</span></h2><p>$M45</p><table class=wikitable><tr><th>$m1<th>$m1
    <tr><td>$m2<td>$m1<tr><td>$m1<td>$m3</table><h3><span id=Social_life>$m2</span></h3><p>$M50</p></div>
    <div id=catlinks>$L</div></div></div><div id=mw-panel><h3>$x1</h3>$L</div>
    <div id=footer><ul><li>$X14<li>$X22</ul>""",
    """<div id=app><div class=css-1ax>$L</div><div class=css-9qz><div class=css-k2><h1 class=css-77>$m9</h1>
    <p class=css-w6>$M20</p></div><div class=css-s99><div class=css-53><p class=css-at>$M35<p class=css-at>$M28</div>
    </div><div class=css-0a><p>Advertisement</p></div><div class=css-s99><div class=css-53><p class=css-at>$M44
    <p class=css-at>$M19</div></div></div><div class=css-r4><div class=css-c><a href=/><h3>$x8</h3></a><p>$X20</div>
    <div class=css-c><a href=/><h3>$x7</h3></a><p>$X25</div></div><div class=css-f>$L<p>© 2031 $x3</div></div>""",
    """<table width=100%><tr><td colspan=2><font size=5>$x3</font><tr><td width=150><a href=/>$x1</a><br>
    <a href=/>$x2</a><br><a href=/>$x1</a><td><h2>$m5</h2><p>$M50<p>$M32<p>$M61<tr><td colspan=2><hr>
    <center>Copyright 1999 $x2</center></table>""",
    """<nav class=wy-nav-side>$L$L</nav><section class=wy-nav-content-wrap><div class=wy-nav-content>
    <div role=navigation>$L</div><div role=main class=document><section id=search-api><h1>$m2</h1><p>$M25
    <section id=request-headers><h2>$m2</h2><p>$M18</p><div class=highlight><pre>$m12</pre></div>
    <div class="admonition warning"><p class=admonition-title>$m1<p>$M16</div></section><section id=pagination>
    <h2>$m1</h2><p>$M30<dl><dt>$m1<dd><p>$M9<dt>$m1<dd><p>$M7</dl></section></section></div>
    <footer>$L<p>© $x4</footer></div></section>""",
    """<div id=onetrust-banner><p>$X45</div><header>$L</header><main><article><h1>$m8</h1><figure><img>
    <figcaption>$M11</figcaption></figure><div data-component=text-block><p>$M24</div><div data-component=text-block>
    <p>$M21</div><div data-component=links-block>$L</div><div data-component=text-block><p>$M30</div>
    <div data-component=subheadline-block><h2>$m3</h2></div><div data-component=text-block><p>$M27</div>
    <section><h2>Related Topics</h2>$L</section></article></main><footer>$L<p>$X20</footer>""",
    """<div class=wrapper><div class=top>$L</div><div class=left><h1>$m4</h1><p>$M40</p><div class=recipe-card>
    <h2>$m1</h2><ul class=ingredients><li>$m3<li>$m4<li>$m2<li>$m3</ul><h2>$m1</h2><ol class=directions><li>$M18
    <li>$M22<li>$M12</ol></div><div class=usercomments><div class=c><b>$x2</b><p>$X30</div><div class=c><b>$x2</b>
    <p>$X48</div></div></div><div class=right><h3>$x2</h3><p>$X32</p>$L</div></div>""",
    """<div class=navbar>$L</div><div class=container><div class=row><div class=col-lg-8><h1 class=mt-4>$m5</h1><hr>
    <p class=lead>$M26<p>$M38<blockquote class=blockquote><p class=mb-0>$M12</blockquote><p>$M41</p><hr>
    <div class="card my-4"><h5 class=card-header>Leave a Comment:</h5><form><textarea></textarea></form></div>
    <div class="media mb-4"><div class=media-body><h5>$x2</h5>$X40</div></div><div class="media mb-4">
    <div class=media-body><h5>$x2</h5>$X36</div></div></div><div class=col-md-4><div class="card my-4">
    <h5 class=card-header>$x2</h5><div class=card-body>$X24</div></div></div></div></div><footer><p>$x5</footer>""",
    """<div id=header-wrapper><h1 class=title>$x3</h1><p class=description>$X14</div><div id=main-wrapper>
    <div class="post hentry"><h3 class="post-title entry-title">$m6</h3><div class="post-body entry-content">$M160</div>
    <div class=post-footer>Posted by $x2</div></div><div class=comments id=comments><h4>3 comments:</h4><dl><dt>$x3
    <dd><p>$X40<dt>$x3<dd><p>$X15<dt>$x3<dd><p>$X80</dl></div></div><div id=sidebar-wrapper><h2>$x2</h2>$L</div>""",
    """<site-header>$L</site-header><app-root><app-story><h1>$m7</h1><app-text><p>$M33<p>$M29</p></app-text>
    <ad-unit><p>$X10</p></ad-unit><app-text><p>$M41</p></app-text></app-story><app-comments><p>$X50<p>$X20</p>
    </app-comments></app-root><site-footer><p>$x8</p></site-footer>""",
    """<div id=kopf>$L</div><div id=inhalt><div class=artikel><h1>$m7</h1><p class=vorspann>$M25<p>$M48<h3>$m4</h3>
    <p>$M52</p><div class=werbung>Anzeige</div><p>$M37</p></div><div class=leser><h3>14 Kommentare</h3>
    <div class=beitrag><div class=name>$x2</div><p>$X60</div><div class=beitrag><div class=name>$x2</div><p>$X75</div>
    </div></div><div id=spalte><h3>$x2</h3>$L</div><div id=fuss>$L<p>$x6</div>""",
    """<p><a href=/>$x1</a></p><h1>$m4</h1><p>$M70<p>$M45<pre>$m20</pre><p>$M8<h2>$m3</h2><ol><li>$M15<li>$M21</ol>
    <p>$M33</p><hr><address>© $x4</address>""",
    """<header><h1>$x2</h1>$L</header><div class=hero><h1>$m9</h1><p class=dek>$M18</div><div class=columns>
    <div class=story-text><p>$M36<p>$M42</p><aside class=pullout><p>$X14</aside><p>$M25</p><div class=inline-signup>
    <h4>$x4</h4><p>$X18<form><input></form></div><p>$M39</div><div class=most-viewed><h2>$x2</h2>$L</div></div>""",
    """<nav>$L</nav><main><article class="gh-article post tag-advertising no-image"><header class=gh-header><h1>$m5</h1>
    </header><section class="gh-content gh-canvas"><p>$M14</section></article><section class=read-next>
    <article class=card><a href=/><h3>$x6</h3><p>$X45</a></article><article class=card><a href=/><h3>$x5</h3><p>$X50</a>
    </article></section></main><footer>$L</footer>""",
    """<form id=aspnetForm><div id=ctl00_Top>$L</div><div id=ctl00_LeftNav>$L</div><div id=ctl00_PlaceHolderMain>
    <h1><span id=ctl00_lblTitle>$m8</span></h1><div class=ms-rtestate-field><div>$M45</div><div>$M38</div><div>$M20
    </div></div></div><div id=ctl00_Bottom><span>$X16</span>$L</div></form>""",
    """<div class=skip><a href=#c>Skip to content</a></div><div class=c-header>$L</div><article>
    <h1 class=c-article-title>$m12</h1><section aria-label=Abstract><h2>$m1</h2><p>$M90</section><section id=Sec2>
    <h2>$m1</h2><div class=c-section><p>$M70<h3>$m4</h3><p>$M55</div></section><section id=discussion><h2>$m1</h2>
    <div class=c-section><p>$M85<p>$M40</div></section></article><aside><h2>$x3</h2><p>$X30</aside><div>$L</div>""",
]


def render_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Fill a layout with random words and return the HTML and its main-text blocks."""
    rng, main_blocks = random.Random(seed), []

    def fill_placeholder(placeholder: re.Match) -> str:
        text = (
            " ".join(rng.choices(WORDS, k=int(placeholder[2]))).capitalize()
            + "." * placeholder[1].isupper()
        )
        main_blocks.extend([text] * (placeholder[1] in "Mm"))
        return text

    with_links = layout.replace("$L", f"<ul>{'<li><a href=/>$x2</a>' * 4}</ul>")
    return re.sub(r"\$([MmXx])([0-9]+)", fill_placeholder, with_links), main_blocks
