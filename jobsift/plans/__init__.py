"""Query plans: each public function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the input tables (see ``jobsift.sources.tables``).
"""
