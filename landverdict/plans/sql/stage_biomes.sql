-- biome outlines, names normalised, latest per biome code
WITH ranked AS (
  SELECT CAST(cd_bioma AS VARCHAR) AS biome_code, upper(trim(bioma)) AS biome_name, geom AS geometry_wkt,
    file_hash, source_filename, ingested_at,
    row_number() OVER (PARTITION BY CAST(cd_bioma AS VARCHAR) ORDER BY ingested_at DESC, upper(trim(bioma)) DESC NULLS LAST,
      geom DESC NULLS LAST, file_hash DESC NULLS LAST, source_filename DESC NULLS LAST) AS rn
  FROM biome_shapes
)
SELECT biome_code, biome_name, geometry_wkt, file_hash, source_filename, ingested_at FROM ranked WHERE rn = 1
