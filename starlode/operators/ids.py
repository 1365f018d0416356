"""Dictionary encoding of string ids as dense integers, for matrix and shuffle-heavy jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.baskets import ID_KINDS
from starlode.plans.branches import map_concurrently
from starlode.plans.lineage import materialize
from starlode.plans.ranking import number_rows
from starlode.plans.skew import skew_join

Dictionaries = dict[str, DataFrame]


def build_id_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``id`` in a column with its ``n_rows`` and zero-based rank ``idx``."""
    id_counts = (
        df.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n_rows")).dropna()
    )
    return number_rows(id_counts, ["id"], "idx", start=0)


def build_id_dictionaries(df: DataFrame) -> Dictionaries:
    """Build the ``user_id`` and ``business_id`` dictionaries, keyed by kind."""
    dictionaries = map_concurrently(
        df.sparkSession, lambda kind: build_id_dictionary(df, f"{kind}_id"), ID_KINDS
    )
    return dict(zip(ID_KINDS, dictionaries))


def encode_ids(df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Replace each ``<kind>_id`` with ``<kind>_idx``, which is null for an unknown id."""
    encoded = _map_id_columns(df, dictionaries, "id", "idx")
    return encoded.drop(*[f"{kind}_id" for kind in dictionaries])


def decode_ids(df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the original ``<kind>_id`` for each encoded ``<kind>_idx`` column."""
    return _map_id_columns(df, dictionaries, "idx", "id")


def _map_id_columns(
    df: DataFrame, dictionaries: Dictionaries, source: str, target: str
) -> DataFrame:
    for kind, dictionary in dictionaries.items():
        lookup = dictionary.select(source, target).toDF(
            f"{kind}_{source}", f"{kind}_{target}"
        )
        df = skew_join(df, lookup, f"{kind}_{source}", "left")
    return df


@dataclass(frozen=True)
class IdCodec:
    """Maps string ids to and from compact integer codes to reduce shuffle size.

    Codes preserve the sort order of the ids, so tie-breaking is unchanged. Without a
    ``dictionary``, encoding and decoding are no-ops.
    """

    dictionary: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdCodec:
        """Build a codec for a column. Non-string ids, such as existing codes, get a no-op codec."""
        if dict(df.dtypes)[column] != "string":
            return cls()
        ids = df.select(F.col(column).alias("id")).dropna().distinct()
        return cls(number_rows(ids, ["id"], "idx", start=0))

    def by_hash(self) -> IdCodec | None:
        """Return this codec keyed by ``_hash``, or None on a collision or without a dictionary."""
        if self.dictionary is None:
            return None
        hashed = self.dictionary.withColumn("id", _hash("id"))
        return (
            None
            if hashed.groupBy("id").count().filter("count > 1").count()
            else IdCodec(hashed)
        )

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the ids in a column with their codes; null or unknown ids become null."""
        return self._replace(df, column, "id", "idx")

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in a column with their ids."""
        return self._replace(df, column, "idx", "id")

    def decode_sets(self, df: DataFrame, column: str) -> DataFrame:
        """Decode a column of non-empty code sets into id sets. Input rows must be distinct."""
        if self.dictionary is None:
            return df
        members = self.decode(df.withColumn("_member", F.explode(column)), "_member")
        ids = F.sort_array(F.collect_list("_member")).alias("_ids")
        aggregated = members.groupBy(*df.columns).agg(ids)
        return aggregated.withColumn(column, F.col("_ids")).drop("_ids")

    def _replace(
        self, df: DataFrame, column: str, source: str, target: str
    ) -> DataFrame:
        if self.dictionary is None:
            return df
        lookup = self.dictionary.select(source, target).toDF(column, "_word")
        joined = skew_join(df, lookup, column, "left")
        return joined.withColumn(column, F.col("_word")).select(*df.columns)


def dictionary_encode(df: DataFrame, *columns: str) -> tuple[DataFrame, list[IdCodec]]:
    """Encode the given columns and return the materialized result with an ``IdCodec`` per column.

    ``df`` is read several times. Where possible, the lookup joins shuffle hashes instead of ids.
    """
    codecs = map_concurrently(
        df.sparkSession, lambda column: IdCodec.of(df, column), columns
    )
    hash_codecs = dict(
        zip(columns, map_concurrently(df.sparkSession, IdCodec.by_hash, codecs))
    )
    encoded = df.withColumns(
        {column: _hash(column) for column in columns if hash_codecs[column]}
    )
    for column, codec in zip(columns, codecs):
        encoded = (hash_codecs[column] or codec).encode(encoded, column)
    return materialize(encoded), codecs


def _hash(column: str) -> Column:
    return F.when(F.isnotnull(column), F.xxhash64(column))
