"""DuckDB reference query for file name validation. The tests compare the job's output against it."""

from zonepress.plans.checks_sql import NUMBER_AND_VERDICT

FILE_NAME_CHECKS = f"""
    SELECT *, {NUMBER_AND_VERDICT}
    FROM (SELECT DISTINCT file_id, file_name, substring(file_name, 1, 4) AS t_datasetname FROM transfer_file)
"""
