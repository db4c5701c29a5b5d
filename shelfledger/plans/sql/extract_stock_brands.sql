select raw as raw_name, brand, lines from {{brand_forms}} where feed = 'stock'
