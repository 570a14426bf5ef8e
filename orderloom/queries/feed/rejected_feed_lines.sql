-- uses: classified_lines
SELECT file_name, line_no, line_text, CASE
    WHEN regexp_matches(line_text, '[\r\n]') THEN 'line_break'
    WHEN regexp_full_match(',' || line_text, '(,([^",]*|"([^"]|"")*")){1,6}') THEN 'too_few_fields'
    WHEN regexp_full_match(',' || line_text, '(,([^",]*|"([^"]|"")*")){8,}') THEN 'too_many_fields'
    ELSE 'broken_quotes'
END AS reason
FROM classified_lines WHERE kind = 'rejected'
