"""Small web pages with marked main text, from which main-text extraction learns.

They are made up for this purpose. An element's ``data-main`` says whether it is main
text (1) or not (0), and so are the elements inside it that don't say otherwise.
"""

PAGES = [
    """<body data-main=0><header class="site-header"><a href=/>Home</a></header><nav class="menu main-nav"><ul><li><a href=a>News</a>
    <li><a href=b>About us</a></ul></nav><main data-main=1><article><h1>A title</h1><p>First words of it.</p><p>And a second paragraph.</p>
    <h2>Part two</h2><p>More text.</p><ul><li>One thing</li><li>Another thing</li></ul><blockquote><p>A quotation.</p></blockquote>
    <div class="share social" data-main=0><a href=x>Share</a><a href=y>Like</a></div>
    <section class="comments" id="comments" data-main=0><h3>Comments</h3><div class="comment"><p>I agree.</p></div>
    <div class="comment"><p>I do not.</p></div></section></article></main><aside class="sidebar"><h3>Latest</h3><ul><li><a href=1>One</a>
    <li><a href=2>Two</a></ul></aside><footer class="footer"><p>Our address</p></footer></body>""",
    """<body data-main=0><div id="header"><div class="logo">Name</div></div><div id="nav" class="navbar navigation"><a href=1>Start</a></div>
    <div id="content" class="content entry post" data-main=1><h1>A title</h1><div><p>Some text.</p></div><p>Text.</p><table><tr><td>cell</td><th>head</th></tr></table>
    <pre>x = 1</pre><div class="ad advert advertisement ads" data-main=0>Buy this</div><p>Further text.</p>
    <form class="newsletter subscribe" data-main=0><label>Your address</label><button>Send</button></form></div>
    <div id="sidebar" class="widget"><div class="related"><a href=3>More</a></div></div><div id="footer" class="copyright">All rights reserved</div></body>""",
    """<body data-main=0><div class="cookie notice banner consent" role="alert"><p>We use cookies.</p><button>Fine</button></div>
    <div class="breadcrumb breadcrumbs"><a href=1>Top</a></div><div class="wrapper container"><article class="article story" data-main=1><h1>A title</h1>
    <figure><figcaption>A picture</figcaption></figure><section><h2>Part</h2><p>Words.</p><p>More words.</p></section><dl><dt>Term</dt><dd>Meaning</dd></dl>
    <aside data-main=0><p>Elsewhere</p></aside><nav class="pagination pager" data-main=0><a href=2>Next</a></nav>
    <footer data-main=0><p>Written by someone</p></footer></article></div>
    <div class="promo sponsored sponsor"><p>An offer</p></div><div class="popup modal overlay"><p>Sign in</p></div></body>""",
    """<body data-main=0><div class="ad">Buy</div><div class="ads">Buy more</div><div class="notice">Closed on Monday</div><div class="menu"><ul><li>Tea</ul></div>
    <div role="main" class="main text body" data-main=1><h1>A title</h1><h3>Below it</h3><p>Text.</p><p>Text again.</p><ol><li>First</li></ol>
    <header data-main=0><p>A date</p></header><div class="comments reader-comments replies" data-main=0><p>First!</p><p>Second!</p></div></div>
    <form class="search login"><label>Find</label></form><section class="related recommended"><h2>See also</h2><p>This</p></section>
    <div class="footer"><p>Contact</p></div><div class="sidebar"><p>Weather</p></div></body>""",
    """<body data-main=0><nav><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></nav><div class="ad">An advert.</div><article data-main=1><h1>A title</h1>
    <p>A paragraph.</p><p>Another.</p><p>One more.</p><div><p>In a box.</p></div><form data-main=0><p>Vote</p></form></article>
    <section id="comments" data-main=0><p>Nice.</p></section><aside><p>Aside</p></aside><footer>Name of the site</footer></body>""",
    """<body data-main=1><h1>A title</h1><p>Text in the page itself.</p><p>More of it.</p><p>The end.</p></body>""",
    """<body data-main=1><p>Only text.</p><p>And text.</p><p>And text again.</p><div data-main=0 class="footer"><p>Written by hand</p></div></body>""",
    """<body data-main=0><header><h1>Name of the site</h1><p>What it is about</p></header><div data-main=1><h1>A title</h1><p>Text.</p><p>Text.</p><p>Text.</p>
    <div><p>Text.</p><p>Text.</p></div></div><footer><p>Contact</p><p>Terms</p></footer></body>""",
    """<body data-main=0><header class="header"><h1>Name of the site</h1><h2>What it is about</h2></header><div><div data-main=1><h2>A title</h2><p>Text.</p><p>Text.</p>
    <p>Text.</p><p>Text.</p></div></div><div class="header top"><h1>Name</h1></div><div class="comments"><h3>Comments</h3><p>Good.</p><p>Bad.</p><p>Good.</p></div></body>""",
]
