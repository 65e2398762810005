SELECT v[1] AS profit_center_cd, v[2] AS profit_center_desc, v[3] AS company_cd, v[4] AS parent_center_cd,
    v[5] AS valid_from, v[6] AS valid_to,
    file_path AS _source_file, folder AS _source_folder, delimiter AS _delimiter_used
FROM loaded_records
WHERE folder = 'z_prfcent'
