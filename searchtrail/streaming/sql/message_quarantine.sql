SELECT msg_offset, sent_at, payload_bytes, reason FROM (${decoded_messages}) WHERE reason IS NOT NULL
