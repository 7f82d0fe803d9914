"""The jobs: marts, reports, data-quality checks and pipeline runs.

Each job is a function of a table mapping (see :class:`wattbook.sources.tables.Tables`)
returning a DataFrame; sinks are separate steps in :mod:`wattbook.plans.operations`.
"""
