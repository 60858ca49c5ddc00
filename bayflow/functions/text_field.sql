-- A text field of the map named fields: strings unescaped, other values as compact JSON.
fields['$input'] ->> '$'
