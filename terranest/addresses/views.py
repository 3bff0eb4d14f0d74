"""Address views: localities denormalised with their ancestors, and single-line labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.levels import CITY, LOCALITY, NEIGHBORHOOD, PROVINCE, at_level
from terranest.operators.joins import skew_safe_join

ADDRESS_LEVELS = (LOCALITY, *LOCALITY.ancestors)
LABEL_LEVELS = (LOCALITY, NEIGHBORHOOD, CITY, PROVINCE)


def address_units(units: DataFrame) -> DataFrame:
    """Return one row per locality and distinct ancestor chain. Missing ancestors have a null id and name."""
    addresses = units.filter(at_level(LOCALITY)).selectExpr(
        "id AS locality_id",
        "name AS locality_name",
        *(level.id_column for level in LOCALITY.ancestors),
    )
    for level in LOCALITY.ancestors:
        ancestors = (
            units.filter(at_level(level))
            .selectExpr("id", f"name AS {level.name_column}")
            .distinct()
        )
        with_join_key = addresses.withColumnRenamed(level.id_column, "id")
        addresses = skew_safe_join(
            with_join_key,
            ancestors.selectExpr("*", f"id AS {level.id_column}"),
            "id",
            "left",
        ).drop("id")
    return addresses.select(
        *(c for level in ADDRESS_LEVELS for c in (level.id_column, level.name_column))
    ).distinct()


def address_labels(addresses: DataFrame) -> DataFrame:
    """Return the distinct labels for each locality in the output of ``address_units``."""
    return addresses.select("locality_id", _address_label()).distinct()


def find_ambiguous_labels(addresses: DataFrame) -> DataFrame:
    """Return labels shared by multiple localities, with the number of municipalities that could disambiguate them."""
    return (
        addresses.groupBy(_address_label())
        .agg(
            F.count_distinct("locality_id").alias("n_localities"),
            F.min("locality_id").alias("lowest_id"),
            F.max("locality_id").alias("highest_id"),
            F.count_distinct("municipality_id").alias("n_municipalities"),
        )
        .filter("n_localities > 1")
    )


def sample_hierarchy(addresses: DataFrame, size: int = 20) -> DataFrame:
    """Return the ``size`` localities with the lowest ids, each with the names from its lowest-id ancestor chain."""
    nulls_last_key = ", ".join(
        f"{level.id_column} IS NULL, {level.id_column}" for level in LOCALITY.ancestors
    )
    name_fields = ", ".join(
        f"{level.name_column} AS {level.table}" for level in ADDRESS_LEVELS
    )
    chains = addresses.groupBy("locality_id").agg(
        F.expr(f"min_by(struct({name_fields}), struct({nulls_last_key})) AS chain")
    )
    return chains.select("locality_id", "chain.*").orderBy("locality_id").limit(size)


def _address_label() -> Column:
    """Build the comma-separated label, skipping null names but keeping empty strings."""
    return F.concat_ws(", ", *(level.name_column for level in LABEL_LEVELS)).alias(
        "label"
    )
