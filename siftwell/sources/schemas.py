"""Schemas for the raw inputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
DECIMAL = DoubleType()
DATE = DateType()
INSTANT = TimestampType()
INTEGER = IntegerType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_struct(**dict.fromkeys(schema.names, TEXT))


API_POST = build_struct(
    id=COUNT,
    created_at=INSTANT,
    full_text=TEXT,
    lang=TEXT,
    user=build_struct(screen_name=TEXT, followers_count=COUNT),
    entities=build_struct(
        hashtags=ArrayType(build_struct(text=TEXT)),
        urls=ArrayType(build_struct(expanded_url=TEXT)),
    ),
    retweeted_status=build_struct(id=COUNT),
    fetched_at=INSTANT,
)

# Matches the header of the collector's CSV exports, including the misspelled `languange`.
POST_EXPORT = build_struct(
    date=TEXT,
    tweet=TEXT,
    username=TEXT,
    all_hashtags=TEXT,
    followers=TEXT,
    languange=TEXT,
)
COLLECTED_POST = StructType([*POST_EXPORT, StructField("run_at", INSTANT)])

FILE_LINE = build_struct(file_name=TEXT, line_no=COUNT, delivered_at=INSTANT, line=TEXT)

# Columns of the epidemic case file in positional order, with their target types.
CASE_REPORT = build_struct(
    iso_code=TEXT,
    continent=TEXT,
    location=TEXT,
    date=DATE,
    total_cases=COUNT,
    new_cases=COUNT,
    total_deaths=COUNT,
    new_deaths=COUNT,
    total_cases_per_million=DECIMAL,
    new_cases_per_million=DECIMAL,
    total_deaths_per_million=DECIMAL,
    new_deaths_per_million=DECIMAL,
    new_tests=COUNT,
    total_tests=COUNT,
    total_tests_per_thousand=DECIMAL,
    new_test_per_thousand=DECIMAL,
    new_tests_smoothed=DECIMAL,
    new_tests_smoothed_per_thousand=DECIMAL,
    tests_units=TEXT,
    stringency_index=DECIMAL,
    population=COUNT,
    population_density=DECIMAL,
    median_age=DECIMAL,
    aged_65_older=DECIMAL,
    aged_70_older=DECIMAL,
    gdp_per_capita=DECIMAL,
    extreme_poverty=DECIMAL,
    cardiovasc_death_rate=DECIMAL,
    diabetes_prevalence=DECIMAL,
    female_smokers=DECIMAL,
    male_smokers=DECIMAL,
    handwashing_facilities=DECIMAL,
    hospital_beds_per_thousand=DECIMAL,
    life_expectancy=DECIMAL,
)

INVOICE_LINE = build_struct(
    invoiceno=TEXT,
    stockcode=TEXT,
    description=TEXT,
    quantity=COUNT,
    invoicedate=TEXT,
    customerid=COUNT,
    country=TEXT,
)

TRACK = build_struct(
    id=TEXT,
    name=TEXT,
    artists=TEXT,
    release_date=TEXT,
    duration_ms=COUNT,
    tempo=DECIMAL,
    energy=DECIMAL,
)

MESSAGE = build_struct(
    msg_offset=COUNT,
    msg_partition=COUNT,
    arrived_at=INSTANT,
    msg_key=TEXT,
    value=BinaryType(),
)
