"""The batch jobs, one package per subject.

In each package, ``queries`` runs whole jobs and ``steps`` their single stages, both as functions of a session
and a warehouse folder. ``sql`` states the same results as DuckDB SQL, against which the tests check them.
"""
