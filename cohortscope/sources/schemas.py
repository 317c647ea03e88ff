"""Declared schemas of the input tables.

Tables are always read with these schemas rather than with inference, so a
stray file with a different layout fails loudly instead of changing types, and
streaming reads (which require a schema) use the very same definitions.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The survey answer columns, in the order of the survey form and the CSV header.
ANSWER_COLUMNS = [
    ("sex", StringType()), ("age", IntegerType()), ("address", StringType()),
    ("famsize", StringType()), ("Pstatus", StringType()), ("Medu", IntegerType()),
    ("Fedu", IntegerType()), ("Mjob", StringType()), ("Fjob", StringType()),
    ("reason", StringType()), ("guardian", StringType()), ("traveltime", IntegerType()),
    ("studytime", IntegerType()), ("failures", IntegerType()), ("schoolsup", StringType()),
    ("famsup", StringType()), ("paid", StringType()), ("activities", StringType()),
    ("higher", StringType()), ("internet", StringType()), ("romantic", StringType()),
    ("famrel", IntegerType()), ("freetime", IntegerType()), ("goout", IntegerType()),
    ("Dalc", IntegerType()), ("Walc", IntegerType()), ("health", IntegerType()),
    ("absences", IntegerType()),
]
ANSWER_NAMES = [name for name, _ in ANSWER_COLUMNS]


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SURVEY_RESPONSES = _struct(
    [("response_id", LongType()), ("student_ref", StringType()), ("school_code", StringType()),
     ("wave", IntegerType()), ("submitted_at", TimestampType()), ("received_at", TimestampType()),
     ("channel", StringType())]
    + ANSWER_COLUMNS
    + [("comment", StringType())]
)

SURVEY_UPLOADS = _struct(
    [("upload_id", LongType()), ("line_no", IntegerType()), ("file_name", StringType()),
     ("school_code", StringType()), ("uploaded_at", TimestampType()), ("line", StringType())]
)

SCHOOLS = _struct(
    [("school_code", StringType()), ("school_name", StringType()), ("district", StringType()),
     ("area", StringType()), ("sector", StringType()), ("opened_year", IntegerType()),
     ("submits_via", StringType())]
)

GRADE_RECORDS = _struct(
    [("record_id", LongType()), ("student_ref", StringType()), ("school_code", StringType()),
     ("school_year", StringType()), ("subject", StringType()), ("G1", IntegerType()),
     ("G2", IntegerType()), ("G3", IntegerType()), ("record_kind", StringType()),
     ("source", StringType()), ("recorded_at", TimestampType())]
)

GRADE_FORECASTS = _struct(
    [("forecast_id", LongType()), ("student_ref", StringType()), ("school_year", StringType()),
     ("subject", StringType()), ("forecast_grade", DoubleType()), ("forecast_band", IntegerType()),
     ("made_by", StringType()), ("made_at", TimestampType())]
)

TABLE_SCHEMAS = {
    "survey_responses": SURVEY_RESPONSES,
    "survey_uploads": SURVEY_UPLOADS,
    "schools": SCHOOLS,
    "grade_records": GRADE_RECORDS,
    "grade_forecasts": GRADE_FORECASTS,
}
