SELECT * FROM $edited_facts
