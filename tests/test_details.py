"""Detail-page, requirement and skill jobs against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict

import brute as B
from compare import expect
from jobsift.plans import vocab_queries as V

PAGE = ("crawl_id", "url", "job_id")
FIELDS = ["title", "company", "location", "work_type", "classifications", "full_description"]


def _k(d):
    return tuple(d[k] for k in PAGE)


def test_headings_normalized(spark, root):
    g = defaultdict(list)
    for h in B.load(root, "headings"):
        g[B.hnorm(h["heading"])].append(h)
    want = [(n, v[0]["kind"] if len({h["kind"] for h in v}) == 1 else "conflict", len({h["heading"] for h in v})) for n, v in g.items()]
    expect(V.headings_normalized(spark, root), want)


def test_lexicon_normalized(spark, root):
    g = defaultdict(list)
    for t in B.load(root, "lexicon"):
        if t["category"] in ("tool", "skill", "domain"):
            g[t["term"].strip().lower()].append(t)
    want = [(n, min(t["canonical"] for t in v), min(t["category"] for t in v), len(v)) for n, v in g.items()]
    expect(V.lexicon_normalized(spark, root), want)


def _mentions(root, cats=("tool", "skill", "domain")):
    _, canon, cat = B.vocab(root, cats)
    out = []
    for d in B.details(root):
        if d["full_description"] is not None:
            for c in B.mentions(d["full_description"], canon, cat, cats):
                out.append((d["crawl_id"], d["job_id"], c))
    return out


def test_few_pages_are_held_as_text_at_once():
    import tracemalloc

    import pyarrow as pa

    from jobsift.operators.details import detail_fields

    # Made-up pages of 20 KB with a body of 10 KB.
    page = f"<div data-automation='jobAdDetails'>{'word ' * 2000}</div><!--{'x' * 10000}-->"
    pages = pa.array([page, None] * 2000)
    read = detail_fields().func
    tracemalloc.start()
    found = read(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000 and found[3998].as_py()["full_description"] == ("word " * 2000).strip() and found[1].as_py()["title"] is None
    assert peak < 10_000_000, peak
