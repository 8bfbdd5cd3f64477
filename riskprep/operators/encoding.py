"""One-hot encoding that drops the first level of each column as the baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from riskprep.frames import aggregate, melt, project, create_small_dataframe
from riskprep.functions.categories import encode_category, one_hot
from riskprep.functions.literals import string_array
from riskprep.operators.level_tables import LevelJoin, lookup_column_name, store_levels
from riskprep.operators.running import with_running_totals
from riskprep.runtime import MAX_COLLECTED_ROWS
from riskprep.sources.workspace import Workspace


@dataclass(frozen=True)
class CategoryLevels:
    """The distinct non-null values of each categorical column, indexed from 0 in code point order.

    Levels few enough to collect to the driver are held in ``listed`` and inlined as literals in the query plan.
    Otherwise they are stored in a lookup ``table`` and joined. Methods take ``value_exprs``, which maps each column
    to the SQL expression to encode.
    """

    sizes: dict[str, int]
    listed: dict[str, list[str]] | None = None
    table: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], workspace: Workspace | None = None
    ) -> CategoryLevels:
        """Index the levels of each column, writing a lookup table to the workspace if needed."""
        if not columns:
            return cls({}, {})
        distinct_df = melt(df, columns).filter("value IS NOT NULL").distinct()
        limit = MAX_COLLECTED_ROWS.of(df.sparkSession)
        if len(level_rows := distinct_df.limit(limit + 1).collect()) <= limit:
            levels_by_column = {
                column: sorted(value for name, value in level_rows if name == column)
                for column in columns
            }
            return cls(
                {column: len(levels) for column, levels in levels_by_column.items()},
                levels_by_column,
            )

        sorted_df = project(
            distinct_df.orderBy("value"),
            "*",
            place="monotonically_increasing_id()",
            n_levels="1",
        )
        ranked_df = with_running_totals(
            sorted_df, ["column_name"], ["place"], ["n_levels"]
        )
        table_path = store_levels(
            project(ranked_df, "column_name", "value", number="int(n_levels_before)"),
            workspace,
        )
        cardinalities = dict(
            aggregate(
                df.sparkSession.read.parquet(table_path),
                ["column_name"],
                size="count(*)",
            ).collect()
        )
        return cls(
            {column: cardinalities.get(column, 0) for column in columns},
            table=table_path,
        )

    @property
    def widths(self) -> dict[str, int]:
        """The number of dummy variables for each column."""
        return {column: max(size - 1, 0) for column, size in self.sizes.items()}

    def joins(self, value_exprs: Mapping[str, str]) -> list[LevelJoin]:
        """Return the lookup joins that must be applied before evaluating the encoding expressions."""
        return (
            [
                LevelJoin(self.table, column, value_exprs[column])
                for column in self.sizes
            ]
            if self.table
            else []
        )

    def dummies(self, value_exprs: Mapping[str, str]) -> str:
        """Build SQL for an int array of all dummy variables. Baseline, null and unseen values encode as all zeros."""
        one_hot_exprs = [
            one_hot(self._number(column, value_exprs), width)
            for column, width in self.widths.items()
            if width
        ]
        return (
            f"concat({', '.join(one_hot_exprs)})"
            if one_hot_exprs
            else "CAST(array() AS ARRAY<INT>)"
        )

    def set_names(self, value_exprs: Mapping[str, str]) -> str:
        """Build SQL for an array of the names of the dummy variables that equal 1."""
        name_exprs = (
            f"IF({self._number(column, value_exprs)} > 0, '{column}_' || {value_exprs[column]}, NULL)"
            for column in self.sizes
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    def listed_names(self) -> list[str]:
        """Return the dummy variable names in order if the levels were collected; :meth:`entries` works either way."""
        return [
            f"{column}_{level}"
            for column, levels in (self.listed or {}).items()
            for level in levels[1:]
        ]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the ``column_name``, ``value`` and index (``number``) of each level."""
        if self.table:
            return spark.read.parquet(self.table)
        level_rows = (
            (column, level, index)
            for column, levels in self.listed.items()
            for index, level in enumerate(levels)
        )
        return create_small_dataframe(
            spark, level_rows, "column_name string, value string, number int"
        )

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the zero-based index (``entry_no``) and ``name`` of each dummy variable."""
        offsets = dict(
            zip(self.sizes, accumulate(self.widths.values(), initial=0), strict=False)
        )
        index_expr = f"{encode_category('column_name', offsets)} + number - 1"
        return project(
            self.rows(spark).filter("number > 0"),
            entry_no=index_expr,
            name="column_name || '_' || value",
        )

    def _number(self, column: str, value_exprs: Mapping[str, str]) -> str:
        if self.table:
            return f"coalesce({lookup_column_name(column)}, 0)"
        return f"coalesce(int(array_position({string_array(self.listed[column][1:])}, {value_exprs[column]})), 0)"
