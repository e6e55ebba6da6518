select * exclude (file_id, status, is_accepted) from @delivered_records where status = 'loaded' and is_accepted
