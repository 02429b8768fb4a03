"""Labelled web pages to train the main-text model on.

The pages are made up: layouts as common sites use them, filled with invented words.
``*`` marks a block of the main text; every other block is something around it. Names in
square brackets become invented text of that length in words.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    """<head><title>[5]</title></head><body><nav><ul><li><a href="#">[1]</a></li><li><a href="#">[1]</a></li>
    <li><a href="#">[2]</a></li></ul></nav><div class="ad">[8]</div><article><h1>*[6]</h1><p>*[40]</p><p>*[3]</p>
    <p>*[25]</p><p>*[60]</p></article><footer>&copy; [3]</footer></body>""",
    """<body><header><a href="/">[2]</a><form><input><button>[1]</button></form></header><div class="cookie-notice"><p>[15]</p>
    <button>[1]</button></div><main><h1>*[7]</h1><p>*[30]</p><h2>*[3]</h2><p>*[50]</p><ul><li>*[6]</li><li>*[8]</li></ul>
    <blockquote>*[20]</blockquote></main><aside><h3>[2]</h3><ul><li><a>[5]</a></li><li><a>[6]</a></li></ul></aside>
    <footer><p>[12]</p><a>[2]</a></footer></body>""",
    """<body><div id="menu"><a>[1]</a> <a>[1]</a> <a>[1]</a></div><div id="content"><h1>*[5]</h1><div class="share"><a>[1]</a><a>[1]</a>
    </div><p>*[45]</p><div class="advert"><p>[14]</p></div><p>*[2]</p><p>*[35]</p></div><div id="comments"><h3>[2]</h3>
    <div class="comment"><p>[25]</p></div><div class="comment"><p>[40]</p></div></div><div id="footer">[9]</div></body>""",
    """<body><div class="top-banner">[10]</div><div class="wrapper"><div class="sidebar"><p>[20]</p><a>[4]</a></div>
    <div class="post-body"><h2>*[6]</h2><p>*[55]</p><p>*[12]</p><table><tr><td>*[2]</td><td>*[3]</td></tr></table><p>*[28]</p></div>
    <section class="related"><h4>[2]</h4><p><a>[7]</a></p><p><a>[8]</a></p></section></div><footer>[6]</footer></body>""",
    """<body><header><h1>[3]</h1><nav><a>[1]</a><a>[2]</a></nav></header><article><header><h1>*[8]</h1></header><p>*[33]</p>
    <aside class="promo">[12]</aside><p>*[41]</p><pre>*[15]</pre><section class="comments"><article><p>[30]</p></article><article><p>[18]</p>
    </article><form><label>[2]</label><textarea></textarea></form></section></article><div class="newsletter"><p>[11]</p></div></body>""",
    """<body><div class="notice">[14]</div><article><h1>*[4]</h1><p>*[22]</p></article><div id="disqus_thread"><p>[35]</p><p>[9]</p></div>
    <div class="consent-popup"><p>[28]</p><a>[1]</a></div><footer><p>[30]</p></footer></body>""",
    """<body><p>*[30]</p><p>*[8]</p><p>*[45]</p><p>*[2]</p></body>""",
    """<body><div class="nav-bar"><span>[1]</span><span>[1]</span></div><h1>*[6]</h1><p>*[38]</p><p>*[17]</p><div class="sponsored"><p>[22]</p></div>
    <p>*[44]</p><form class="login"><p>[6]</p></form><div class="footer">[8]</div></body>""",
    """<body><nav class="breadcrumb"><a>[1]</a><a>[1]</a></nav><section><h1>*[5]</h1><div>*[50]</div><div>*[27]</div><figure><figcaption>*[9]</figcaption>
    </figure></section><section class="user-reviews"><p>[24]</p><p>[31]</p></section><aside>[18]</aside><footer>[4]</footer></body>""",
)


def pages(copies: int = 12, seed: int = 7) -> list[str]:
    """Each layout several times, with other words and lengths; ``*`` stays before main text."""
    draw = random.Random(seed)

    def words(match: re.Match) -> str:
        count = max(1, round(int(match[1]) * draw.uniform(0.4, 1.8)))
        made = ["".join(draw.choices("abdeghilmnorstu", k=draw.randint(2, 9))) for _ in range(count)]
        return " ".join(made) + ("." if count > 3 else "")

    return [re.sub(r"\[(\d+)\]", words, layout) for _ in range(copies) for layout in LAYOUTS]
