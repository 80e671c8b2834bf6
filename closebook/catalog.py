"""Registry of reports and jobs by name. Each takes (spark, source, ...) and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from closebook import jobs, models, streaming
from closebook.plans import audits, clients, finance, instruments, pnl

GROUPS = (pnl, jobs, streaming, audits, finance, instruments, clients, models)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(group, name) for group in GROUPS for name in group.__all__
}
