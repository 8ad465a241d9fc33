WITH all_blocks AS {{text_blocks}}
SELECT * EXCLUDE (body) FROM {{limits_of_bodies: all_blocks}}
