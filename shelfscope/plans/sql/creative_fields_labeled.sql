SELECT file_id, block_no, category,
       {{labelled_field: 'headlines:'}} AS headlines,
       {{labelled_field: 'meta:'}} AS meta,
       {{labelled_field: 'pdp:'}} AS pdp
FROM (SELECT *, [{{strip: line}} FOR line IN string_split(body, chr(10))] AS lines
      FROM {{text_blocks}})
