"""DuckDB reference queries that the tests use to verify the final results of the delivery streams."""

DISTINCT_FILES = """
    SELECT first(file_id ORDER BY sent_at, file_id) AS first_file_id, file_name, sha256(xml_text) AS text_sha256,
        min(sent_at) AS first_sent_at, count(DISTINCT file_id) AS n_sent
    FROM transfer_file
    GROUP BY file_name, xml_text
"""

SESSIONS = """
    WITH file AS (SELECT DISTINCT substring(file_name, 1, 4) AS t_datasetname, file_id, sent_at FROM transfer_file),
    opening AS (
        SELECT DISTINCT t_datasetname, sent_at AS first_sent_at
        FROM file
        WHERE NOT EXISTS (
            SELECT 1
            FROM file earlier
            WHERE earlier.t_datasetname = file.t_datasetname
                AND epoch_us(file.sent_at) - epoch_us(earlier.sent_at) BETWEEN 1 AND 86400000000
        )
    )
    SELECT file.t_datasetname, first_sent_at, max(sent_at) AS last_sent_at,
        last(file_id ORDER BY sent_at, file_id) AS last_file_id, count(*) AS n_files
    FROM file ASOF JOIN opening ON opening.t_datasetname = file.t_datasetname AND sent_at >= first_sent_at
    GROUP BY ALL
"""
