"""Readers for the reading tables, raw line files, broker frames and text lines."""

from tempest.sources.tables import (
    LINES_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_TEMP_SCHEMA,
    TEXT_LINES_SCHEMA,
    read_table,
    stream_table,
    table_path,
)
from tempest.sources.lines import parse_reading_lines, good_lines, bad_lines
