"""Named analyses over the shop's logs, with their default parameters.

Each module's ``*_table(spark, input_dir)`` functions build one result from the
log tables under ``input_dir``; its ``run_*`` jobs read given inputs and write
their outputs. The ``.sql`` files beside the modules state the same results in
plain SQL over the raw log tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
