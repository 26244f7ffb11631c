"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

A plan loads the input tables of ``data_dir`` and composes operators; nothing
is computed until the caller acts on the result.
"""
