SELECT msg_partition, msg_offset, text AS value FROM parsed_messages
