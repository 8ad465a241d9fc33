{{number: replace($1, '$', '')}}
