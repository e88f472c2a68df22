"""Ready-to-run jobs over a folder of Parquet sources.

Every public function in these modules takes a session and that folder, and returns a DataFrame.
Jobs that write data take an `output` path, which defaults to the session's scratch space.
"""
