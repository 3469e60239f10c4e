"""Common website class names and phrases, used only to generate training layouts and never during extraction."""

# Class and id names for each page section, with the two most common first.
PART_NAMES = {
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "comments": "comment comments discussion disqus feedback replies reply respond responses thread",
    "notice": "cookie notice alert banner consent cookies disclaimer gdpr modal newsletter popup subscribe",
    "menu": "menu nav breadcrumb breadcrumbs navbar navigation pager pagination share social tags toc toolbar",
    "sidebar": "related sidebar aside complementary popular rail recommended teaser trending widget",
    "footer": "copyright footer bottom colophon contentinfo foot",
    "header": "header masthead banner brand logo topbar",
    "article": "article post blog entry news story",
    "content": "content main page primary",
    "body": "body content articlebody copy prose richtext text",
    "title": "header title head headline hero intro",
    "byline": "author meta byline date time",
    "inset": "caption note callout code example figure gallery highlight list media quote recipe step summary table",
    "layout": "container wrapper area block box col grid inner item list outer row section site slot unit wrap",
}
# Boilerplate-like names that sites put on the article's own elements to indicate its state, topic or access level.
MISLEADING_NAMES = (
    "ad-free comments-open has-comments has-sidebar layout-sidebar nav-top no-ads share-enabled tag-social with-rail "
    "category-advertising commentary legal-text"
)
PARAGRAPH_NAMES = "dropcap first lead legal locked metered paragraph paywall paywall premium side subscriber text"

# Boilerplate headings, and article headings that resemble them. "{}" is a placeholder for a number.
COMMENT_HEADINGS = (
    "Comments|Comments|{} Comments|{} comments|Comments ({})|Reader comments|{} Responses|{} replies|Leave a comment|"
    "Leave a Reply|Join the conversation|What readers say|{} thoughts on this|Kommentare|{} Kommentare|Commentaires|"
    "{} commentaires|Comentarios|{} comentarios"
)
TEASER_HEADINGS = (
    "Related|Related articles|Related posts|Related stories|Read more|Read next|More stories|Most read|Popular|"
    "Recommended for you|You may also like|Trending now|Recent posts|Mehr zum Thema|À lire aussi|Te puede interesar"
)
ARTICLE_HEADINGS = (
    "Related work|Side effects|Legal history|Discussion|Comments on the method|Advertising and the press|Social impact|"
    "The bottom line|Popular culture|Navigation at sea|Market share|The menu|Search and rescue|Baking cookies|"
    "Response times|Header fields|Background|Results|Notes|Conclusion|Step {}|Ingredients"
)
# Common boilerplate phrases for each page section.
STOCK_LINES = {
    "advert": "Advertisement|Sponsored|Sponsored content|Buy now and save {}%!|Anzeige|Publicité|Publicidad|"
    "Article continues below|Special offer: shop now.",
    "notice": "We use cookies.|This site uses cookies to improve your experience.|Accept all cookies|"
    "By continuing you agree to our privacy policy.|Sign up for our newsletter.|Subscribe to continue reading.|"
    "Subscribe now for full access.|Please enable JavaScript.|Get the latest news in your inbox.|Log in to comment.|"
    "Wir verwenden Cookies.|Nous utilisons des cookies.|Utilizamos cookies.",
    "footer": "All rights reserved.|Copyright {}|© {}|© {}. All rights reserved.|Terms of use|Powered by|Filed under|"
    "Posted in|Alle Rechte vorbehalten.|Tous droits réservés.",
    "menu": "Share this|Share this article|Follow us|Tags:|Menu|Skip to content|Contents",
}
