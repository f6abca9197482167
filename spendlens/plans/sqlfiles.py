"""Reference SQL for the reports, kept beside the jobs as ``sql/<report>.sql``
(``spendlens/plans/sql`` for batch jobs, ``spendlens/streaming/sql`` for streams).

Each file states a report's result in plain SQL over the ledger tables
registered as views under their own names. The test-suite runs them in an
embedded DuckDB and compares with the Spark jobs. ``${name}`` placeholders are
filled from the job's parameters.
"""

from __future__ import annotations

import os
from string import Template

from spendlens.plans import defaults

_PACKAGE = os.path.dirname(os.path.dirname(__file__))
SQL_DIRS = [os.path.join(_PACKAGE, "plans", "sql"), os.path.join(_PACKAGE, "streaming", "sql")]


DEFAULT_PARAMS = {
    "start": defaults.START,
    "end": defaults.END,
    "as_of": defaults.AS_OF,
    "history_category_id": str(defaults.HISTORY_CATEGORY_ID),
}


def _files() -> dict[str, str]:
    return {f[:-4]: os.path.join(d, f) for d in SQL_DIRS for f in os.listdir(d) if f.endswith(".sql")}


def available() -> list[str]:
    return sorted(_files())


def render(name: str, **params) -> str:
    with open(_files()[name], encoding="utf-8") as fh:
        text = fh.read()
    values = dict(DEFAULT_PARAMS)
    values.update({k: str(v) for k, v in params.items()})
    return Template(text).substitute(values)
