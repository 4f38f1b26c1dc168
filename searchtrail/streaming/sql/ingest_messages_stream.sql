SELECT msg_offset, userid, searchtype, keyword, createdat FROM (${decoded_messages}) WHERE reason IS NULL
