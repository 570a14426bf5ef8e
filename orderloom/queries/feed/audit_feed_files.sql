-- uses: classified_lines
SELECT file_name,
    count(*) AS total_lines,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'empty') AS empty_lines,
    count(*) FILTER (kind = 'good') AS good_lines,
    count(*) FILTER (kind = 'rejected') AS rejected_lines,
    min(line_no) FILTER (kind = 'rejected') AS first_rejected_line,
    arg_min(kind, line_no) = 'header' AS starts_with_header
FROM classified_lines GROUP BY file_name
