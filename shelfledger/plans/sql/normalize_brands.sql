select raw as raw_brand, brand, lines from {{brand_forms}} where feed = 'sales'
