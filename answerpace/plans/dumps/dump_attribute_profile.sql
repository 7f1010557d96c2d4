SELECT dump, attribute, count(*) AS present_count,
       any_value(record_count) - count(*) AS absent_count,
       count(*) - count(reading.filled) AS blank_count,
       count(reading.number) AS integer_count, count(reading.ms) AS date_count,
       max(length(reading.text))::INT AS max_length
FROM readings JOIN (SELECT dump, count(*) AS record_count FROM records GROUP BY dump) USING (dump)
GROUP BY dump, attribute
