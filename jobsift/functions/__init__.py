"""Column-level helpers: text rules, dates, vocabularies and the HTML text reader."""
