SELECT label, path, label_index FROM manifest
