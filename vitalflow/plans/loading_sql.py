"""Reference SQL (DuckDB dialect) for the archive manifest, used to test it."""

from __future__ import annotations

_HEAD_HAS = ("(position('{m}' IN substr(content, 1, 512)) > 0 AND "
             "octet_length(encode(substr(substr(content, 1, 512), 1, "
             "position('{m}' IN substr(content, 1, 512)) - 1))) + {n} <= 512)")

ARCHIVE_MANIFEST_SQL = f"""
WITH e AS (SELECT DISTINCT archive_id, entry_order, entry_name,
                  lower(entry_name) LIKE '%.xml' AS is_xml,
                  lower(entry_name) LIKE '%export_cda.xml' AS is_decoy,
                  {_HEAD_HAS.format(m='<HealthData', n=11)}
                  OR {_HEAD_HAS.format(m='DOCTYPE HealthData', n=18)} AS has_root
           FROM archive_entries),
a AS (SELECT archive_id, bool_or(is_xml AND NOT is_decoy) AS has_real,
             arg_min(entry_name, entry_order) FILTER (WHERE is_xml AND NOT is_decoy AND has_root) AS real_main,
             arg_min(entry_name, entry_order) FILTER (WHERE is_xml AND is_decoy AND has_root) AS decoy_main
      FROM e GROUP BY archive_id)
SELECT a.archive_id,
       coalesce(x.subject_id, regexp_extract(x.path, '([^/]*)/[^/]*$', 1)) AS subject_id,
       x.path,
       CASE WHEN a.has_real THEN a.real_main ELSE a.decoy_main END AS main_entry,
       CASE WHEN (CASE WHEN a.has_real THEN a.real_main ELSE a.decoy_main END) IS NULL
            THEN 'no_main_document' END AS error
FROM a LEFT JOIN export_archives x USING (archive_id)"""
