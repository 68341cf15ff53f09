"""Screening of open jobs against the user's skills, compared with plain Python."""

from __future__ import annotations

from collections import defaultdict

import brute as B
from compare import expect
from test_tracker_upkeep import plain_gap

from jobsift.plans import runs
from jobsift.plans import screening_queries as Q


def test_screening_and_skills_to_learn(spark, root):
    canon = B.vocab(root)[1]
    kinds = B.vocab(root)[0]
    skills, lexicon = B.load(root, "user_skills"), B.load(root, "lexicon")
    started = {c["crawl_id"]: c["run_ts"] for c in B.load(root, "crawls")}
    latest, last_seen = {}, {}
    for j in runs.full_jobs_snapshot(spark, root).collect():
        at = (started[j["crawl_id"]], j["crawl_id"], j["page"], j["pos"])
        latest[j["job_id"]] = max(latest.get(j["job_id"], (at, j)), (at, j), key=lambda pair: pair[0])
    for d in B.details(root):
        shows_job = any(d[c] is not None for c in ("title", "company", "location", "work_type", "classifications", "full_description"))
        last_seen[d["url"]] = max(last_seen.get(d["url"], (d["fetched_at"], False)), (d["fetched_at"], shows_job))
    applied = {t["url"].strip() for t in B.load(root, "tracker") if t["apply"]}
    rows, lacking = [], defaultdict(list)
    for _, j in latest.values():
        if j["url"] in applied or not last_seen[j["url"]][1]:
            continue
        body = j["full_description"]
        wanted = B.core(" ".join(line for _, line, _ in B.sections(body, kinds, True)), canon) if body else ""
        required, missing, gap = plain_gap(wanted, skills, lexicon)
        rows.append((j["job_id"], j["title"], j["company"], j["url"], required, missing, gap, (required - missing) / required if required else None))
        for name in gap.split(", ") if gap else []:
            lacking[name].append(missing == 1)
    ranked = [(*r, 1 + sum((o[7] is not None) and (r[7] is None or o[7] > r[7]) for o in rows)) for r in rows]
    assert ranked
    expect(Q.job_screening_run(spark, root), ranked)
    # Core requirements are canonical names, so a name here is its own meaning.
    expect(Q.skills_to_learn(spark, root), [(name, len(only), sum(only)) for name, only in lacking.items()])
