"""Small pages with labelled regions, from which the main-text model learns.

``label="main"`` marks article text and ``label="other"`` everything a reader
would skip; a label holds for all that lies inside, up to the next one.
Elements outside any label only frame the page.
"""

#: Articles are mostly paragraphs, with some headings and lists.
MORE = "<p>The story goes on for a while.</p>" * 8 + "<h2>What next</h2><ul><li>Wait and see</li><li>Ask again</li></ul>"

#: Regions that some pages place within the article.
SKIPPED = """<header label="other"><p>Skip</p></header><aside label="other"><p>Skates</p></aside><form label="other"><p>Name</p></form>
    <div class="newsletter" label="other"><p>Letters</p></div><div class="ad" label="other">Boots</div><nav label="other"><a href="/2">Next</a></nav>
    <section class="comments" label="other"><p>Cold!</p></section><footer label="other"><p>By the lake</p></footer>"""

PAGES = [
    f"""<html><head label="other"><title>Rain</title></head><body>
    <nav label="other"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
    <div class="ad" label="other">Buy two umbrellas today</div>
    <article label="main"><h1>Rain again</h1><p>It rained on the hills for nine days.</p>{MORE}<p>Then it stopped.</p></article>
    <footer label="other">&copy; The Paper</footer></body></html>""",
    f"""<html><head label="other"><title>Tea</title></head><body><header class="site-header" label="other"><a href="/">Tea Notes</a>
    <form class="search" label="other"><input><button>Search</button></form></header>
    <div id="wrapper"><main label="main"><h2>Green tea</h2><p>Use water that is not quite boiling.</p>{MORE}
    <ul><li>One spoon of leaves</li><li>Two minutes</li></ul><blockquote>Never rush tea.</blockquote></main>
    <aside class="sidebar widget" label="other"><h3>Popular</h3><ul><li><a href="/a">Black tea</a></li></ul><p>About this site</p></aside></div>
    <section id="comments" class="comments" label="other"><h3>2 comments</h3><div class="comment reply"><p>I like mine cold.</p></div></section>
    <footer class="footer" label="other"><p>All rights reserved</p></footer></body></html>""",
    f"""<html><head label="other"><title>Boats</title></head><body><div class="cookie-notice consent banner" label="other"><p>We use cookies.</p>
    <button>Accept</button></div><div id="header" class="top header" label="other"><h1><a href="/">Harbour</a></h1></div>
    <div class="menu navigation" label="other"><ul><li><a href="/b">Boats</a></li></ul></div>
    <div class="container page"><div class="content post-content entry" label="main"><h1>A new boat</h1><div>The boat came in at dawn.</div>
    <table><tr><th>Length</th><td>12 m</td></tr></table><pre>12 knots</pre>
    <div class="advert sponsored promo" label="other"><p>Cheap ropes</p></div><p>It left at noon.</p>{MORE}
    <div class="share social" label="other"><a href="/s">Share</a></div></div>
    <div class="related recommended" label="other"><h4>More</h4><p><a href="/c">Old boats</a></p></div></div>
    <div class="newsletter subscribe signup" label="other"><form><p>Get our letter</p></form></div>
    <div id="footer" class="copyright legal" label="other">Terms</div></body></html>""",
    f"""<html><head label="other"><title>Owls</title></head><body><div class="breadcrumb breadcrumbs" label="other"><a href="/">Home</a></div>
    <section class="wrap"><article class="story article" label="main"><header label="main"><h1>Owls at night</h1></header>
    <section class="article-body text"><h2>Hearing</h2><p>An owl hears a mouse under snow.</p>{MORE}<figure><figcaption>An owl</figcaption></figure>
    <ol><li>Listen</li><li>Wait</li></ol><dl><dt>Owl</dt><dd>A bird</dd></dl></section>
    <aside class="ads advertisement" label="other"><p>Bird seed</p></aside><nav class="pagination pager" label="other"><a href="/2">Next</a></nav>
    <section class="discussion comment-list" label="other"><div class="comment" label="other"><p>Lovely bird.</p></div>
    <ol class="comments"><li class="comment"><p>Agreed!</p></li></ol></section></article></section>
    <div class="notice alert popup modal" label="other"><p>Your trial ends soon.</p></div>
    <div class="login toolbar" label="other"><form><label>Name</label><select><option>One</option></select></form></div>
    <footer label="other"><nav><ul><li><a href="/t">Terms</a></li></ul></nav><p>Printed on paper</p></footer></body></html>""",
    f"""<html><head label="other"><title>Snow</title></head><body><header label="other"><h1>Mountain News</h1><p>Since 1900</p></header>
    <section class="cookie notice" label="other"><h2>Cookies</h2><p>Please agree.</p></section>
    <main label="main"><article><h1>First snow</h1><p>The pass closed at six.</p>{MORE}<h2>Roads</h2><p>Drive slowly.</p></article></main>
    <section class="comments" label="other"><h2>What readers say</h2><p>Finally!</p><p>Too early.</p></section>
    <section class="related" label="other"><h2>Read next</h2><p>Last year's snow</p></section>
    <section class="newsletter" label="other"><h2>Letters</h2><p>Every Monday</p></section>
    <aside label="other"><h2>Weather</h2><p>Minus two</p></aside><form label="other"><h2>Search</h2><p>Type here</p></form>
    <div class="sidebar" label="other"><h2>Archive</h2><p>By month</p></div><div class="comments" label="other"><h3>Comments</h3>
    <ul><li>Brr</li></ul></div><footer label="other"><h2>Contact</h2><p>Post box 1</p></footer></body></html>""",
    f"""<html><head label="other"><title>Fog</title></head><body label="main"><h1>Fog</h1><p>Nothing to see.</p>{MORE}</body></html>""",
    f"""<html><body><article label="main"><p>No title here.</p>{MORE}</article></body></html>""",
    f"""<html><body><div id="main-content main" label="main"><p>No title here either.</p>{MORE}
    <div class="sidebar" label="other"><p>Links</p></div></div></body></html>""",
    f"""<html><body><article label="main"><h1>Ice</h1><p>The lake froze.</p>{MORE}<header label="other"><p>Skip</p></header>
    <aside label="other"><p>Skates</p></aside><div class="newsletter" label="other"><p>Letters</p></div><form label="other"><p>Name</p></form>
    <div class="share" label="other"><a href="/s">Share</a></div><div class="tags" label="other"><a href="/i">Ice</a></div>
    <div class="ad" label="other">Boots</div><section class="comments" label="other"><p>Cold!</p></section>
    <nav label="other"><a href="/2">Next</a></nav><footer label="other"><p>By the lake</p></footer></article></body></html>""",
    f"""<html><body><article label="main"><p>The lake froze.</p>{SKIPPED}</article></body></html>""",
    f"""<html><body><main label="main"><h1>Frost</h1><p>The lake froze.</p>{SKIPPED}</main></body></html>""",
    f"""<html><body><div class="post content" label="main"><p>The lake froze.</p>{SKIPPED}</div></body></html>""",
    f"""<html><body label="main"><h1>Frost</h1><p>The lake froze.</p>{SKIPPED}</body></html>""",
    """<html><head label="other"><title>Wind</title></head><body label="main"><p>One line on wind.</p></body></html>""",
    """<html><body label="main"><div><p>One line on wind.</p></div></body></html>""",
    """<html><body label="main">One line on wind.</body></html>""",
    """<h1 label="main">Hail</h1><p label="main">It was loud.</p>""",
    """<p label="main">A short note.</p>""",
    """<html><body><div label="main">One line on dew.</div></body></html>""",
    """<html><body><div label="main"><h1>Dew</h1><div>It is wet.</div><div>Then it dries.</div></div></body></html>""",
    """<html><body><nav label="other"><a href="/">Home</a></nav><article label="main"><h1><a href="/d">Dew</a></h1><p>Wet grass.</p>
    <p>Cold feet.</p><p><a href="/m">More on wet grass</a></p></article><footer label="other">Dew Daily</footer></body></html>""",
    """<html><body><main label="main"><h2><a href="/d">Dew</a></h2><div>Wet grass.</div><div><a href="/m">More on wet grass</a></div>
    <p><a href="/n">And on dry grass</a></p></main></body></html>""",
    """<html><body><article label="main"><h1>Dew</h1><div>Wet grass.</div><div>Cold feet.</div></article></body></html>""",
    """<html><body><article label="main"><h2><a href="/d">Dew</a></h2><ul><li><a href="/g">Grass</a></li><li>Feet</li></ul></article></body></html>""",
    """<html><head label="other"><title>Sleet</title></head><body label="main">Sleet is rain with ice.<br>It stings.</body></html>""",
    """<html><body label="main">Sleet falls. <a href="/h">Hail</a> is worse.<p>Both melt.</p></body></html>""",
    """<html><body label="main">Sleet<br><br>By a walker</body></html>""",
]
