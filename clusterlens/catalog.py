"""An immutable named set of inventory DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


class Catalog(Mapping[str, DataFrame]):
    """Table name → DataFrame. Changes return a new Catalog and never touch the old one."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError:
            raise KeyError(f"catalog has no table {name!r}; it holds {sorted(self._tables)}") from None

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Catalog:
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(self.spark, merged)

    def register_views(self) -> None:
        for name, df in self._tables.items():
            df.createOrReplaceTempView(name)
