SELECT row_number() OVER (ORDER BY page_no, line_no) AS row_no, * FROM {{feed_rows}} QUALIFY row_no <= 5000
