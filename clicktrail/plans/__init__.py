"""Query plans: each builds one report or check from DataFrames, plus a ``*_from_tables``
entry point that reads the landed tables under a folder."""
