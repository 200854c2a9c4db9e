SELECT row_id, (('0x' || md5('46:' || row_id)[1:8])::BIGINT % 10000)::INT AS split_hash,
       CASE WHEN split_hash < 7000 THEN 'train' ELSE 'test' END AS split_name
FROM {{clean_profiles}}
