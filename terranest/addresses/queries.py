"""Named address queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.addresses import geocoding, lookup, options, spelling, validation, views
from terranest.addresses.patterns import FORM_FIELDS
from terranest.addresses.positions import geocode_forms
from terranest.sources.tables import Release, read_roads, read_table, read_units


def address_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality with the ids and names of its five ancestors."""
    return views.address_units(read_units(spark, data_dir))


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each locality as a single-line label: locality, neighborhood, city and province."""
    return views.address_labels(address_units(spark, data_dir))


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels shared by more than one locality."""
    return views.find_ambiguous_labels(address_units(spark, data_dir))


def hierarchy_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty localities with their ancestor names for manual review."""
    return views.sample_hierarchy(address_units(spark, data_dir))


def select_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the cascading select lists, from country down to bloc."""
    return options.select_lists(read_units(spark, data_dir))


def autocomplete_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten localities for each name prefix."""
    return options.autocomplete_options(Release.read(spark, data_dir))


def address_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each submitted form matches exactly one locality, and return its id if so."""
    forms = validation.deduplicate_requests(
        _read_requests(spark, data_dir), *FORM_FIELDS
    )
    return validation.validate(
        forms, validation.count_pattern_matches(read_units(spark, data_dir))
    )


def street_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid form's street exists in its locality or city."""
    return validation.validate_streets(
        _read_requests(spark, data_dir), Release.read(spark, data_dir)
    )


def address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three localities for each free-text address."""
    return lookup.lookup_addresses(
        _read_requests(spark, data_dir), address_units(spark, data_dir)
    )


def address_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest known names for each misspelt locality."""
    return spelling.suggest_locality_names(
        _read_requests(spark, data_dir), read_units(spark, data_dir)
    )


def frequent_unknown_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently requested locality names that are missing from the release."""
    return spelling.find_frequent_unknown_localities(
        _read_requests(spark, data_dir), read_units(spark, data_dir)
    )


def similar_locality_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants among the locality names in each province."""
    return spelling.find_similar_locality_names(read_units(spark, data_dir))


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each submitted form to its street, falling back to the deepest uniquely identified unit."""
    return geocode_forms(
        read_table(spark, data_dir, "address_requests"), Release.read(spark, data_dir)
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unit containing each submitted position at every level."""
    return geocoding.reverse_geocode(
        _read_requests(spark, data_dir), read_units(spark, data_dir)
    )


def nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored road nearest to each submitted position."""
    return geocoding.find_nearest_road(
        _read_requests(spark, data_dir), read_roads(spark, data_dir)
    )


def address_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid form's position is inside its matched locality."""
    return geocoding.check_positions(
        _read_requests(spark, data_dir), read_units(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_requests")
