"""A reusable index for exact similarity lookups against a catalogue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samewise.operators.similarity.join import check_max_distance, join_sets_on_keys
from samewise.operators.similarity.keys import BucketKeys
from samewise.operators.similarity.matches import SetMatches
from samewise.operators.similarity.rare_tokens import PrefixFilter, TokenOrder
from samewise.operators.similarity.token_sets import TokenSets
from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import SizedTable, read_table

MANIFEST = "index.json"

# Increment whenever the table layout or key generation changes.
FORMAT_VERSION = 1


@dataclass(frozen=True)
class SimilarityIndex:
    """A catalogue's distinct sets, their bucket keys and the token order used to generate the keys."""

    catalogue: TokenSets
    order: TokenOrder
    keys: BucketKeys
    max_distance: float

    @classmethod
    def build(cls, catalogue: DataFrame, max_distance: float) -> "SimilarityIndex":
        """Build an index from a table of ``id`` and ``tokens``."""
        check_max_distance(max_distance)
        sets = TokenSets.of_one(catalogue)
        order = TokenOrder.fit(sets)
        return cls(
            sets, order, PrefixFilter(order).keys(sets, max_distance), max_distance
        )

    def probe(self, profiles: DataFrame) -> SetMatches:
        """Match a table of ``id`` and ``tokens`` (side b) against the catalogue (side a)."""
        sets = TokenSets.of_one(profiles)
        keys = PrefixFilter(self.order).keys(sets, self.max_distance)
        if not keys.table.fits_broadcast:
            # Catalogue frequencies do not predict probe-side bucket sizes, so any key could be skewed.
            keys = BucketKeys(
                keys.table.select("* EXCEPT (crowded)", "true AS crowded"),
                sets.sets.rows,
            )
        return join_sets_on_keys(
            self.catalogue, self.keys, sets, keys, self.max_distance
        )

    def save(self, path: str, settings: dict) -> None:
        """Write the index to a new directory. ``settings`` records the tokenization settings."""
        tables = {
            "members": self.catalogue.members.select("id_a", "digest"),
            "sets": self.catalogue.sets.narrowed(lambda df: df.drop("copies_b")),
            "order": self.order.table,
            "keys": self.keys.table.narrowed(lambda df: df.drop("in_b")),
        }
        fs = HadoopFileSystem(self.keys.table.frame.sparkSession)
        fs.require_absent(path)
        for name, table in tables.items():
            table.frame.write.parquet(f"{path}/{name}")
        manifest = {
            "settings": _build_index_settings(self.max_distance, settings),
            "most_copies": self.catalogue.most_copies,
            "crowded_rank": self.order.crowded_rank,
            "abridged": self.order.abridged,
            "crowded_rows": self.keys.crowded_rows,
            "tables": {
                name: {
                    "rows": table.rows,
                    "bytes": table.bytes,
                    "schema": table.frame.schema.jsonValue(),
                }
                for name, table in tables.items()
            },
        }
        # Write the manifest last, as it marks the index as complete.
        fs.write_json(f"{path}/{MANIFEST}", manifest)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, max_distance: float, settings: dict
    ) -> "SimilarityIndex":
        """Load a saved index, raising ``ValueError`` if it was saved with different settings."""
        manifest = HadoopFileSystem(spark).read_json(f"{path}/{MANIFEST}")
        saved = manifest["settings"]
        expected = _build_index_settings(max_distance, settings)
        mismatched = sorted(
            name for name in saved | expected if saved.get(name) != expected.get(name)
        )
        if mismatched:
            raise ValueError(
                f"the index in {path} was saved with other settings: {', '.join(mismatched)}"
            )

        def load_table(name: str) -> SizedTable:
            metadata = manifest["tables"][name]
            df = read_table(
                spark, [f"{path}/{name}"], StructType.fromJson(metadata["schema"])
            )
            return SizedTable(df, metadata["rows"], metadata["bytes"])

        return cls(
            TokenSets(
                load_table("members"), load_table("sets"), manifest["most_copies"]
            ),
            TokenOrder(
                load_table("order"),
                manifest["crowded_rank"],
                abridged=manifest.get("abridged", False),
            ),
            BucketKeys(load_table("keys"), manifest["crowded_rows"]),
            max_distance,
        )


def _build_index_settings(max_distance: float, settings: dict) -> dict:
    return {**settings, "max_distance": max_distance, "format_version": FORMAT_VERSION}
