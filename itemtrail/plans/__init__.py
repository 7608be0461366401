"""Jobs built from the operators.

* ``queries``       - one function per job over a folder of Parquet tables.
* ``jobs``          - multi-stage jobs that write their tables into one folder.
* ``edge_table``    - a stored edge table kept equal to a recount by idempotent merges.
* ``tables``        - loaders that turn raw tables into canonical inputs.
* ``reference_sql`` - independent SQL statements used to test the jobs.
"""
