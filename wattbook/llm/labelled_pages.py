"""Made-up web pages with labels, to train the main-text model.

``data-main="1"`` marks an element whose text belongs to the article, ``data-main="0"`` one inside
it whose text does not. The attribute is removed before a page is looked at.
"""

PAGES = [
    """<html><head><title>Tides</title><style>p{}</style></head><body><header><h2>The Daily Shore</h2></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/w">Weather</a></li></ul></nav>
<div class="ad">Buy two boats and pay for only one of them this week.</div>
<article data-main="1"><h1>Tides are rising</h1><p>The harbour was closed on Monday after the water had passed the old mark.</p>
<p>Nobody was hurt.</p><ul><li>Monday: closed</li><li>Tuesday: open from noon</li></ul>
<p>Repairs of the quay will go on until the end of the month, the town said in a short note.</p></article>
<footer>&copy; The Daily Shore. All rights reserved.</footer></body></html>""",
    """<html><body><div id="menu"><a href="/a">Recipes</a><a href="/b">Wine</a></div><div class="cookie-notice"><p>We use cookies
to make this site better for you and for our partners.</p><button>Accept</button></div><div class="post-content" data-main="1">
<h1>Bread without kneading</h1><p>Mix flour, water, salt and a little yeast, then leave the dough alone for a whole night.</p>
<blockquote>Time does the work that your hands would do.</blockquote><p>Bake it hot.</p><pre>flour 500 g  water 375 g</pre></div>
<div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten soups for cold evenings at home</a></li></ul></div>
<div id="comments"><h3>Comments</h3><p>I tried this yesterday and my family loved it, thank you so much for the recipe!</p>
<p>Mine was flat.</p></div><div class="footer"><p>Contact and imprint</p></div></body></html>""",
    """<html><body><header class="site-header"><a href="/">Logo</a><form action="/s"><label>Search this site</label><input></form></header>
<main data-main="1"><h1>How glaciers move</h1><h2>Ice under pressure</h2><p>Under its own weight the ice begins to flow, slowly
at first, and faster where meltwater reaches the ground.</p><p>Short.</p><h3>Cracks</h3><p>Where the slope changes, the surface
breaks and deep cracks open across the stream of ice.</p><table><tr><td>Speed</td><td>30 m a year</td></tr></table>
<aside data-main="0"><p>Subscribe to our newsletter and never miss a story about mountains again.</p></aside>
<p>Most valleys in the north were shaped in this way.</p></main><footer><ul><li><a href="/i">Imprint</a></li></ul></footer></body></html>""",
    """<html><body><nav class="navbar"><a href="/">Start</a> <a href="/x">Archive</a></nav><article data-main="1"><h1>A new bridge</h1>
<p>The council has chosen a design with two slim towers and a wide lane for bicycles.</p><div class="share" data-main="0"><p>Share this
article with your friends</p><a href="/f">Share</a></div><p>Work starts in spring. It should take three years and cost less than planned.</p>
<p>Yes.</p><section class="comments" data-main="0"><h3>Reader comments</h3><article><p>They should have built a tunnel,
as everybody in this town has been saying for years and years.</p></article><article><h4>Re: tunnel</h4><p>And who should pay for it?</p></article></section></article>
<aside class="related"><h3>Related stories</h3><p>Ferry service ends after more than a hundred years on the river.</p></aside>
<footer><p>Printed on recycled paper by the city press.</p></footer></body></html>""",
    """<html><body><div class="banner"><p>Sale! Half price on all winter coats until Sunday evening.</p></div><div class="header"><p>Garden notes</p></div>
<div class="article-body" data-main="1"><h1>Pruning apple trees</h1><p>Cut in late winter, before the buds swell, and always just above a bud.</p>
<ol><li>Remove dead wood.</li><li>Open the crown to the light.</li><li>Shorten last year's growth by a third.</li></ol><p>Old trees need patience.</p>
<div class="advertisement" data-main="0"><p>The sharpest saw you will ever own, now with a free case.</p></div><p>A tree that was never cut
should be thinned over several winters.</p></div><form class="newsletter"><p>Leave your address to get a letter from us every month.</p>
<select><option>Weekly</option></select></form><div class="footer-links"><a href="/p">Privacy</a></div></body></html>""",
    """<html><body><section class="notice"><p>This site will be down for maintenance on Saturday night.</p></section><div id="content" data-main="1">
<h1>Night trains return</h1><div><p>Three new lines link the capital with the coast from December on.</p><p>Tickets go on sale in May.</p></div>
<div><p>Sleeping cars were taken out of service ten years ago because too few people used them.</p></div><figure><figcaption>A sleeping car of the
old kind</figcaption></figure></div><div class="menu"><ul><li><a href="/t">Timetable</a></li><li><a href="/m">Map</a></li></ul></div>
<div role="complementary" class="widget"><p>Weather today: sunny with some clouds in the afternoon.</p></div><footer><p>Imprint</p></footer></body></html>""",
    """<html><body><nav><a href="/">Index</a></nav><h1 data-main="1">Salt from the sea</h1><p data-main="1">Shallow basins are filled in
spring, and by late summer the sun has left a white crust behind.</p><p data-main="1">It is raked by hand.</p><aside><p>More than forty
families once lived from salt along this coast, and a museum tells their story.</p><p>It is open on every day of the week but Monday,
and children may enter without a ticket.</p></aside><footer><p>Written by people who like the sea, for everybody else who does.</p></footer></body></html>""",
    """<html><body><div><a href="/">Start</a> <a href="/maps">Maps of all walks</a> <a href="/huts">Huts and places to sleep</a></div><div data-main="1">
<h1>Over the pass</h1><p>The path leaves the village behind the mill and climbs through a forest of larches for two hours.</p><p>Take water.</p>
</div><div><a href="/older">Older walks in these mountains</a></div><div>Printed with care</div></body></html>""",
]
