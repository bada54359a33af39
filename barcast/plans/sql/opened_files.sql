SELECT file_id, landed_at,
       nullif(regexp_extract(file_name, '(?s)\A(.+)_raw_data\.csv\z', 1), '') AS ticker,
       string_split(replace(if(starts_with(csv_text, chr(65279)), csv_text[2:], csv_text), chr(13) || chr(10), chr(10)),
                    chr(10)) AS lines,
       string_split(lines[1], ',') AS header,
       CASE WHEN ticker IS NULL THEN 'ignored'
            WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN list_sort([name FOR name IN header IF name IN ('Date', 'Open', 'High', 'Low', 'Close', 'Volume')])
                 != ['Close', 'Date', 'High', 'Low', 'Open', 'Volume'] THEN 'bad_header'
            ELSE 'read' END AS status
FROM bar_files
