"""One function per named job. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the hospital tables (see ``carepath.sources``). The functions
only declare plans; the caller decides when to run them.
"""
