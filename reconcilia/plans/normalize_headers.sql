-- Export headers in light and full form, with collisions flagged.
SELECT table_name, header AS raw_name, trim(regexp_replace(trim(header), '[\r\n]', ' ', 'g')) AS light_name, regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(header, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g') AS full_name,
       count(*) OVER (PARTITION BY table_name, lower(regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(header, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g'))) > 1 AS collides
FROM export_headers
