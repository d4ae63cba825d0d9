WITH measured AS (
    SELECT *, [len(string_split(line, ',')) - len(header) FOR line IN lines[2:]] AS surpluses
    FROM {{downloaded_lines}}
)
SELECT
    download_id,
    url,
    len(header)::INTEGER AS header_fields,
    list_unique(header) < len(header) AS repeated_header,
    len([surplus FOR surplus IN surpluses IF surplus = 0]) AS kept_lines,
    len([surplus FOR surplus IN surpluses IF surplus < 0]) AS short_lines,
    len([surplus FOR surplus IN surpluses IF surplus > 0]) AS long_lines
FROM measured
