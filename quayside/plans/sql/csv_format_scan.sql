SELECT file_name, record_number, pieces IS NOT NULL AS well_formed,
       texts[1] AS field_1, texts[2] AS field_2, texts[3] AS field_3, texts[4] AS field_4,
       texts[5] AS field_5, texts[6] AS field_6, texts[7] AS field_7, texts[8] AS field_8,
       texts[9] AS field_9, texts[10] AS field_10, texts[11] AS field_11, texts[12] AS field_12
FROM landed_texts
