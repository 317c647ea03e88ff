"""Input tables: declared schemas and readers."""

from cohortscope.sources.schemas import (
    GRADE_FORECASTS,
    GRADE_RECORDS,
    SCHOOLS,
    SURVEY_RESPONSES,
    SURVEY_UPLOADS,
    TABLE_SCHEMAS,
)
from cohortscope.sources.tables import empty_table, read_table, stream_table, table_path
