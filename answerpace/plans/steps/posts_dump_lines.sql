-- A byte-order mark belongs to the file, not to its first line.
SELECT ltrim(line, chr(65279)) AS line FROM post_lines
