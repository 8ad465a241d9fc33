[trim(line, '-* ') FOR line IN string_split($1, chr(10)) IF {{strip: line}} <> '' AND trim(line, '-* ') <> ''][1:9]
