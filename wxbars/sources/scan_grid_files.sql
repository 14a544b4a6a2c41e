SELECT path, regexp_extract(path, '^/archive/grids/([^/]+)/([^/]*\.grib)$', 1) AS market,
       regexp_extract(path, '^/archive/grids/([^/]+)/([^/]*\.grib)$', 2) AS file_name, length
FROM grid_files
WHERE regexp_matches(path, '^/archive/grids/[^/]+/[^/]*\.grib$')
