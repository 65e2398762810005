SELECT material_id, _source_file, sha256(concat_ws('||', *COLUMNS('^[^_]'))) AS _record_hash
FROM z_material
