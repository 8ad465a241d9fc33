SELECT file_id, block_no, category,
       {{strip: split_part(body, ',', 1)}} AS headlines,
       {{strip: split_part(body, ',', 2)}} AS meta,
       {{strip: split_part(body, ',', 3)}} AS pdp
FROM {{text_blocks}}
