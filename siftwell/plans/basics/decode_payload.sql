SELECT msg_partition, msg_offset, text AS result FROM parsed_messages
