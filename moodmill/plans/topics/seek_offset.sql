SELECT * FROM ({{land_stream}}) WHERE msg_offset >= 250
