SELECT * EXCLUDE (body), strlen(body) AS body_bytes, md5(body) AS body_md5 FROM captures
