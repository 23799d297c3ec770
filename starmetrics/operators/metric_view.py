"""Metric views: measures defined once, evaluated correctly at any grain.

A :class:`MetricView` holds a source DataFrame, an optional always-on filter,
named dimensions (row-level expressions), named measures (aggregate
expressions) and named filters. :meth:`MetricView.query` applies the filter,
groups by any subset of the dimensions and evaluates the measures from base
rows, so a ratio is always pooled from its counts at the requested grain and
never averaged from finer groups. The plan is one partial + final aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class MetricView:
    source: DataFrame
    dimensions: dict[str, Column]
    measures: dict[str, Column]
    filter: Column | None = None
    named_filters: dict[str, Column] = field(default_factory=dict)
    comment: str = ""

    def with_fields(self, dimensions: dict[str, Column] | None = None,
                    measures: dict[str, Column] | None = None,
                    named_filters: dict[str, Column] | None = None) -> "MetricView":
        """A view with extra calculated dimensions, measures or named filters."""
        return MetricView(
            self.source,
            {**self.dimensions, **(dimensions or {})},
            {**self.measures, **(measures or {})},
            self.filter,
            {**self.named_filters, **(named_filters or {})},
            self.comment,
        )

    def base_rows(self, where: list | tuple = ()) -> DataFrame:
        """Source rows passing the view's filter and the given filters."""
        rows = self.source
        if self.filter is not None:
            rows = rows.filter(self.filter)
        for w in where:
            if isinstance(w, str):
                if w not in self.named_filters:
                    raise KeyError(f"unknown named filter {w!r}; known: {sorted(self.named_filters)}")
                rows = rows.filter(self.named_filters[w])
            else:
                rows = rows.filter(w)
        return rows

    def query(self, measures: list[str] | None = None, by: list[str] | tuple = (),
              where: list | tuple = ()) -> DataFrame:
        """Evaluate ``measures`` grouped by the dimensions named in ``by``.

        With no ``by`` the result is the grand total: exactly one row, even
        when no row passes. Unknown names raise ``KeyError``: a measure can
        only be sliced by the view's own dimensions.
        """
        names = list(measures) if measures is not None else list(self.measures)
        for m in names:
            if m not in self.measures:
                raise KeyError(f"unknown measure {m!r}; known: {sorted(self.measures)}")
        for d in by:
            if d not in self.dimensions:
                raise KeyError(f"unknown dimension {d!r}; known: {sorted(self.dimensions)}")
        rows = self.base_rows(where)
        aggs = [self.measures[m].alias(m) for m in names]
        if not by:
            return rows.agg(*aggs)
        return rows.groupBy(*[self.dimensions[d].alias(d) for d in by]).agg(*aggs)
