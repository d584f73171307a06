"""Small labelled web pages, made up to train main-text extraction.

Blocks inside an element with a ``data-main`` attribute are main text; an
element with ``data-other`` inside it is not. The attributes are removed from
the features. Layouts differ in markup and in how much they name their parts.
"""

SENTENCE = ("The council met on Tuesday and agreed, after a long debate, to repair the old bridge "
            "before winter comes. Work starts in June, and the road stays open to buses. ")
OTHER_SENTENCE = ("Beaucoup de lecteurs ont demandé comment la récolte a souffert de la pluie, et les "
                  "producteurs répondent que le marché reste calme. ")

LABELLED_PAGES = (
    f"""<html><head><title>Bridge</title></head><body><header><a href="/">Daily News</a></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Contact</a></li></ul></nav>
    <article data-main><h1>Bridge to be repaired</h1><p>{SENTENCE}</p><p>{SENTENCE * 3}</p><p>Short line.</p>
    <aside data-other><p>Related stories</p><a href="/x">More about bridges</a></aside><p>{SENTENCE * 2}</p></article>
    <section id="comments"><h3>2 comments</h3><div class="comment"><p>{SENTENCE}</p></div></section>
    <footer>Copyright Daily News. All rights reserved.</footer></body></html>""",
    f"""<body><div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
    <div class="menu"><a href="/1">Start</a> <a href="/2">Archive</a></div><div id="content" data-main>
    <h2>La récolte</h2><p>{OTHER_SENTENCE * 2}</p><ul><li>Du blé.</li><li>Du vin rouge.</li></ul><p>{OTHER_SENTENCE}</p>
    <div class="ad" data-other>Achetez maintenant des bottes à petit prix.</div><blockquote>{OTHER_SENTENCE}</blockquote></div>
    <div class="sidebar"><h4>Newsletter</h4><form><label>Email</label><input><button>Subscribe</button></form></div>
    <div class="footer">Mentions légales | Contact</div></body>""",
    f"""<body><table><tr><td><a href="a">Index</a><br><a href="b">Search</a></td><td data-main><b>Report</b>
    <p>{SENTENCE * 4}</p><p>{SENTENCE}</p><p>{SENTENCE * 2}</p></td></tr></table><p>Last changed in May. <a href="m">Mail</a></p></body>""",
    f"""<body><div class="ad">{OTHER_SENTENCE}</div><main data-main><h1>Notes</h1><p>Yes.</p><p>{OTHER_SENTENCE * 5}</p>
    <pre>total = price * amount</pre><p>{OTHER_SENTENCE}</p><form data-other><p>Sign up for more</p></form></main>
    <div class="comments"><div><p>{OTHER_SENTENCE * 2}</p></div></div><footer><p>{SENTENCE}</p></footer></body>""",
    f"""<body><div class="banner notice" role="alert">{SENTENCE}</div><div class="post" data-main><h1>Day one</h1>
    <p>{SENTENCE * 2}</p><div class="share" data-other><a href="s">Share</a> <a href="t">Print</a></div><p>{SENTENCE}</p></div>
    <div class="related"><ul><li><a href="1">Day two</a></li><li><a href="2">Day three</a></li></ul></div></body>""",
    f"""<body><nav><a href="/">Home</a></nav><div class="ad">{SENTENCE}</div><article data-main><h1>Cut off</h1>
    <p>{OTHER_SENTENCE}</p><p>One | two | three</p><p>{OTHER_SENTENCE}</p><p>And then | the""",
)
