"""Page state embedded in search pages, and the search results inside it.

Search pages carry their data as ``window.<STATE> = {...};`` followed by a line break,
in a script that may hold other assignments. The state is a normalised cache: entity
key to object, with ``ROOT_QUERY`` holding search results under keys that embed the
request's arguments.

All parsing here is JVM-side (``instr``, ``regexp_extract``, ``from_json``). Objects are
read as ``map<string,string>`` of raw JSON, which keeps keys in document order (the first
search key wins) and lets values be parsed further only where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions.text import page_param, pinned

# Strict JSON: Spark's reader otherwise accepts single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def state_text(html: Column, site: Site = DEFAULT_SITE) -> Column:
    """Text of the state object: starting at the '{' right after the first marker, up to
    the first '}' that is followed by ';', optional white space and a line break.
    NULL when there is no marker or no such end."""
    marker = site.state_marker
    at = F.instr(html, marker)
    rest = F.when(at > 0, html.substr(at + len(marker), F.length(html)))
    found = F.regexp_extract(rest, r"(?s)^(\{.*?\});\s*\n", 1)
    return F.when(found != "", found)


def raw_map(text: Column) -> Column:
    """A JSON object's entries as map<string,string>, NULL if it is not an object."""
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def first_key_with_prefix(m: Column, prefix: str) -> Column:
    return F.get(F.filter(F.map_keys(m), lambda k: k.startswith(prefix)), 0)


def lookup(m: Column, key: Column) -> Column:
    """Value for ``key`` (the first one written, if repeated); NULL when absent."""
    return F.when(key.isNotNull(), F.try_element_at(m, key))


def page_states(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the state and its search results to captured search pages.

    Adds: page, state_text, state (map or NULL), search_key, jobs (array of raw job
    JSON, NULL when absent or null), places (entity key to display name), n_jobs
    (NULL without a search key). Each page is parsed once.
    """
    base = pages.columns
    step = pages.withColumn("state_text", state_text(F.col("html"), site))
    # Wrapped in brackets, the reader must consume the whole text: anything after the
    # object (a second assignment glued on) makes it invalid instead of being ignored.
    step = step.withColumn("_wrapped", F.from_json(
        F.concat(F.lit("["), F.col("state_text"), F.lit("]")), "array<map<string,string>>", JSON_OPTIONS))
    step = step.withColumn("state", F.when(F.size("_wrapped") == 1, F.element_at("_wrapped", 1)))
    step = step.withColumn("_root", raw_map(lookup(F.col("state"), F.lit("ROOT_QUERY"))))
    step = step.withColumn("search_key", first_key_with_prefix(F.col("_root"), site.search_key_prefix))
    result = lookup(F.col("_root"), F.col("search_key"))
    step = step.withColumn(
        "jobs", F.from_json(result, "struct<results: struct<jobs: array<string>>>", JSON_OPTIONS).results.jobs
    )
    step = step.withColumn("places", place_names(F.col("state")))
    heavy = ["state_text", "state", "search_key", "jobs", "places"]
    out = step.select(*base, *[pinned(F.col(c)).alias(c) for c in heavy])
    return out.withColumn("page", page_param(F.col("url"))).withColumn(
        "n_jobs", F.when(F.col("search_key").isNotNull(), F.coalesce(F.size("jobs"), F.lit(0)))
    )


def place_names(state: Column) -> Column:
    """Entity key to ``displayName.text`` for the state's entities that have one.

    Built once per page, so listings resolve their location reference against a small
    map instead of the whole state.
    """
    names = F.transform_values(
        F.map_filter(state, lambda k, v: (k != "ROOT_QUERY") & v.startswith("{")),
        lambda k, v: F.from_json(v, "struct<displayName: struct<text: string>>", JSON_OPTIONS).displayName.text,
    )
    return F.map_filter(names, lambda k, v: v.isNotNull())


def bad_page_reason(captured_ok: Column) -> Column:
    """Why a requested search page stops paging, tested in order; NULL for a good page.

    Expects the columns of ``page_states`` (state_text, state, search_key, jobs).
    """
    return (
        F.when(~captured_ok, F.lit("fetch_failed"))
        .when(F.col("state_text").isNull(), F.lit("no_state"))
        .when(F.col("state").isNull(), F.lit("bad_state"))
        .when(F.col("search_key").isNull(), F.lit("no_search_key"))
        .when(F.coalesce(F.size("jobs"), F.lit(0)) <= 0, F.lit("no_jobs"))
    )


def state_entries(state: Column) -> Column:
    """The state's top-level entries (repeated keys once, first value): entity_key, and typename,
    the entity's ``__typename`` when it is a string."""
    def entry(key: Column) -> Column:
        value = F.try_variant_get(F.try_parse_json(F.try_element_at(state, key)), "$.__typename", "variant")
        typename = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return F.struct(key.alias("entity_key"), typename.alias("typename"))

    return F.transform(F.array_distinct(F.map_keys(state)), entry)
