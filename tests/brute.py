"""Plain-Python versions of the jobs, written straight from the rules, for comparison.

They load whole tables into memory and loop over rows: fine for the small test tables,
and deliberately nothing like the Spark plans they check.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from jobsift.functions.html_text import marked_texts

BASE = "https://jobs.example.com"
MARK = "window.JOB_APOLLO_DATA = "
PREFIX = "jobSearchV7("
DETAIL = "/id/job/"


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def first_wins(pairs):
    d = {}
    for k, v in pairs:
        if k not in d:
            d[k] = v
    return d


def latest(snaps):
    best = {}
    for r in snaps:
        k = (r["crawl_id"], r["url"])
        order = (r["fetched_at"], r["status"] == "ok")
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}


def html_of(r):
    sol = r["solution"]
    return None if sol is None else sol["response"]


def parse_state(html):
    if html is None:
        return "no_text", None
    i = html.find(MARK)
    if i < 0:
        return "no_text", None
    m = re.match(r"(\{.*?\});[ \t\n\x0b\f\r]*\n", html[i + len(MARK):], re.S)
    if not m:
        return "no_text", None
    try:
        return "ok", json.loads(m.group(1), object_pairs_hook=first_wins)
    except ValueError:
        return "bad", None


def search_part(state):
    rq = state.get("ROOT_QUERY") if isinstance(state, dict) else None
    if not isinstance(rq, dict):
        return None, None
    key = next((k for k in rq if k.startswith(PREFIX)), None)
    if key is None:
        return None, None
    res = rq[key]
    jobs = None
    if isinstance(res, dict) and isinstance(res.get("results"), dict):
        jobs = res["results"].get("jobs")
    return key, jobs if isinstance(jobs, list) else None


def page_no(url):
    m = re.search(r"[?&]page=([0-9]+)", url)
    return int(m.group(1)) if m else None


def id_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    return json.dumps(v)


def num_text(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    s = format(Decimal(repr(v)), "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def salary_text(sal):
    if not isinstance(sal, dict):
        return None
    disp = sal.get("displayValue")
    if isinstance(disp, str) and disp != "":
        return disp
    lo, hi = sal.get("min"), sal.get("max")
    if num_text(lo) is not None and num_text(hi) is not None and lo != 0 and hi != 0:
        s = num_text(lo) + "-" + num_text(hi)
        cur = sal.get("currency")
        if isinstance(cur, str) and cur != "":
            s += " " + cur
        return s
    return None


def listings(root):
    out = []
    for (cid, url), r in latest(load(root, "snapshots")).items():
        if DETAIL in url or r["status"] != "ok":
            continue
        kind, state = parse_state(html_of(r))
        if kind != "ok":
            continue
        _, jobs = search_part(state)
        for pos, j in enumerate(jobs or []):
            j = j if isinstance(j, dict) else {}
            adv = j.get("advertiser")
            loc = j.get("location")
            ref = loc.get("__ref") if isinstance(loc, dict) and isinstance(loc.get("__ref"), str) else None
            ent = state.get(ref) if ref is not None else None
            name = ent.get("displayName") if isinstance(ent, dict) else None
            listed = j.get("listedAt")
            job_id = id_text(j.get("id"))
            out.append(dict(
                crawl_id=cid, url=url, page=page_no(url), pos=pos, job_id=job_id, title=j.get("title"),
                company=adv.get("name") if isinstance(adv, dict) else None,
                location_ref=ref,
                location=name.get("text") if isinstance(name, dict) else None,
                salary=salary_text(j.get("salary")), salary_obj=j.get("salary"),
                description=j.get("abstract"),
                posted=listed.get("dateTimeUtc") if isinstance(listed, dict) else None,
                work_types=j.get("workTypes"),
                link=BASE + DETAIL + job_id if job_id else None,
            ))
    return out


def sightings(root):
    crawls = {c["crawl_id"]: c for c in load(root, "crawls")}
    out = []
    for l in listings(root):
        if l["job_id"] and l["crawl_id"] in crawls:
            c = crawls[l["crawl_id"]]
            out.append(dict(l, run_ts=c["run_ts"], query_slug=c["query"].split("?", 1)[0]))
    return out


ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def iso_parts(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    return local, frac, zone


def posted_date(text):
    if text is None or text == "":
        return ""
    p = iso_parts(text)
    return p[0].strftime("%d/%m/%Y") if p else text


def posted_instant(text):
    p = iso_parts(text)
    if not p:
        return None
    local, frac, zone = p
    micros = int((frac or "0")[:6].ljust(6, "0"))
    local = local.replace(microsecond=micros)
    if zone in (None, "Z"):
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (local - off).replace(tzinfo=dt.timezone.utc)


# --- detail pages and terms ---------------------------------------------------------

FIELDS = [("job-detail-title", None), ("advertiser-name", None), ("job-detail-location", None),
          ("job-detail-work-type", None), ("job-detail-classifications", None), ("jobAdDetails", "div")]


def details(root):
    out = []
    for (cid, url), r in latest(load(root, "snapshots")).items():
        if DETAIL not in url or r["status"] != "ok" or html_of(r) is None:
            continue
        vals = marked_texts(html_of(r), FIELDS, [" "] * 5 + ["\n"])
        out.append(dict(zip(["title", "company", "location", "work_type", "classifications", "full_description"], vals),
                        crawl_id=cid, url=url, job_id=url.split(DETAIL)[-1], fetched_at=r["fetched_at"]))
    return out


def is_word(c):
    return unicodedata.category(c)[0] in "LN"


def vocab(root, cats=("tool", "skill", "domain")):
    heads = defaultdict(set)
    for h in load(root, "headings"):
        heads[hnorm(h["heading"])].add(h["kind"])
    kinds = {k: (v.pop() if len(v) == 1 else "conflict") for k, v in heads.items()}
    terms = defaultdict(list)
    for t in load(root, "lexicon"):
        if t["category"] in cats:
            terms[t["term"].strip().lower()].append(t)
    canon = {k: min(r["canonical"] for r in v) for k, v in terms.items() if k}
    cat = {k: min(r["category"] for r in v) for k, v in terms.items() if k}
    return kinds, canon, cat


def hnorm(s):
    s = s.strip().lower()
    return re.sub(r"\s*:$", "", s)


def sections(body, kinds, whole_fallback):
    if body is None:
        return None
    lines = body.split("\n") if body != "" else []
    cur = None
    tagged = []
    any_head = False
    for i, line in enumerate(lines):
        k = kinds.get(hnorm(line))
        if k is not None:
            cur = k
            any_head = True
            continue
        tagged.append((i, line, cur))
    req = [t for t in tagged if t[2] == "requirements"]
    resp = [t for t in tagged if t[2] == "responsibilities"]
    if req:
        return req
    if resp:
        return resp
    if whole_fallback or not any_head:
        return [(i, l, None) for i, l in enumerate(lines)] if not any_head else [(i, l, None) for i, l in enumerate(lines)]
    return []


def core(text, canon):
    text = text.lower()
    terms = sorted(canon, key=len, reverse=True)
    out = []
    i = 0
    while i < len(text):
        if i == 0 or not is_word(text[i - 1]):
            hit = None
            for t in terms:
                e = i + len(t)
                if text.startswith(t, i) and (e == len(text) or not is_word(text[e])):
                    hit = t
                    break
            if hit:
                c = canon[hit]
                if c not in out:
                    out.append(c)
                i += len(hit)
                continue
        i += 1
    return ", ".join(out)


def mentions(text, canon, cat, cats=("tool", "skill", "domain")):
    text = text.lower()
    found = set()
    for t, c in canon.items():
        if cat[t] not in cats:
            continue
        start = text.find(t)
        while start >= 0:
            e = start + len(t)
            if (start == 0 or not is_word(text[start - 1])) and (e == len(text) or not is_word(text[e])):
                found.add(c)
                break
            start = text.find(t, start + 1)
    return found
