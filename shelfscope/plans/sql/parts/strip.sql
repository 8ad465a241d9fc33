regexp_replace($1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
