"""Log and audit tables written by the import."""

from zonepress.model.tables import Table

# The import status of each file: bad_name, invalid, current or superseded.
IMPORT_LOG = Table.of(
    "import_log",
    key=("file_id",),
    file_id="bigint",
    file_name="string",
    t_datasetname="string",
    sent_at="timestamp",
    run_no="int",
    status="string",
    reason="string",
)

_FILE_COLUMNS = dict(
    file_id="bigint",
    file_name="string",
    t_datasetname="string",
    sent_at="timestamp",
    sender="string",
)

# Rejected files are stored in full. Accepted files only record how many keys their objects and baskets need.
REFUSED_FILES = Table.of(
    "refused_file",
    ("file_id",),
    **_FILE_COLUMNS,
    outcome="string",
    reason="string",
    xml_text="string"
)
ACCEPTED_FILES = Table.of("accepted_file", ("file_id",), **_FILE_COLUMNS, n_keys="int")

# Files from which no staging rows could be parsed.
UNREADABLE_FILES = Table.of(
    "unreadable_file", ("file_id",), **_FILE_COLUMNS, xml_text="string"
)

# One row per validation error. ``position`` numbers the objects per table and file, as IDs may be null or duplicated.
FINDINGS = Table.of(
    "findings",
    key=("file_id", "table_name", "position", "column_name", "fault"),
    file_id="bigint",
    file_name="string",
    position="int",
    table_name="string",
    tid="string",
    column_name="string",
    fault="string",
    value="string",
)

# Content of accepted files that the capture tables cannot store: unparseable geometries and objects of unknown tables.
LOST_CONTENT = Table.of(
    "lost_content",
    key=("file_id", "tid"),
    file_id="bigint",
    t_datasetname="string",
    table_name="string",
    tid="string",
    unreadable_geometry="string",
)

IMPORT_AUDIT = Table.of(
    "import_audit",
    key=("file_id", "topic", "class_name"),
    file_id="bigint",
    topic="string",
    class_name="string",
    t_datasetname="string",
    sent_at="timestamp",
    sender="string",
    n_objects="bigint",
    n_topic_objects="bigint",
)
